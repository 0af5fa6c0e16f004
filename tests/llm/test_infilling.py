import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from millrace.llm import queries, sql
from millrace.llm.infilling import RESULT_FIELDS, FillInMiddle
from tests.llm.support import documents, make_edge_case_documents, get_physical_plan
from tests.support.tables import assert_same_rows, make_dataframe, records


def reference_infill(infilling, doc_id, text):
    text = text or ""
    units = (
        re.findall(r"[^\n]*\n|[^\n]+", text) if infilling.unit == "line" else list(text)
    )
    digest = sha256(
        f"{infilling.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    random_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in infilling.sentinels)
        or random_values[2] % 100 >= infilling.percent
    ):
        return [len(units), "plain", None, None, text]
    low, high = sorted(value % (len(units) + 1) for value in random_values[:2])
    segments = ["".join(units[:low]), "".join(units[low:high]), "".join(units[high:])]
    tagged_segments = {
        key: sentinel + segment
        for key, sentinel, segment in zip("pms", infilling.sentinels, segments)
    }
    form = "spm" if random_values[3] % 100 < infilling.spm_percent else "psm"
    return [
        len(units),
        form,
        len(segments[0]),
        len(segments[1]),
        "".join(tagged_segments[key] for key in form),
    ]


def assert_matches_reference(infilling, docs):
    rows = records(infilling.restore(infilling.transform(docs)))
    assert len(rows) == docs.count()
    for row in rows:
        assert [row[name] for name in RESULT_FIELDS] == reference_infill(
            infilling, row["doc_id"], row["text"]
        )
        assert row["restored"] == (row["text"] or "")
    return rows


@pytest.mark.parametrize(
    "infilling",
    [
        FillInMiddle(),
        FillInMiddle(1, 70, 20, "character", ("<|fim_prefix|>", "§", "<S>")),
    ],
    ids=["lines", "characters"],
)
def test_output_matches_reference_and_round_trips(spark, infilling):
    rng = random.Random(0)
    fragments = [
        "a",
        "é",
        "😀",
        "\n",
        "\n",
        "\r\n",
        " ",
        "<",
        "P>",
        "<S",
        ">",
        "\x00",
        "word",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(3000)]
    rows = assert_matches_reference(
        infilling,
        documents(spark, [*texts, "ends in <", "P> starts", "<M>", "§", "\n", None]),
    )
    assert {row["form"] for row in rows} == {"plain", "psm", "spm"}
    assert any(row["middle_chars"] == 0 for row in rows)


def test_sample_matches_reference_sql_without_shuffle(
    spark, sample, corpus_sql, capsys
):
    digests = queries.infilling_digests(spark, sample.path)
    assert "Exchange" not in get_physical_plan(digests, capsys)
    assert_same_rows(digests, corpus_sql(sql.INFILLING_DIGESTS))


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = (
        make_edge_case_documents(spark)
        .coalesce(1)
        .withColumns(dict.fromkeys([*RESULT_FIELDS, "restored"], lit(1)))
    )
    assert (
        list(assert_matches_reference(FillInMiddle(unit="character"), docs)[0])
        == docs.columns
    )
    assert_matches_reference(FillInMiddle(), docs)
    assert_matches_reference(FillInMiddle(), docs.limit(0))


def test_malformed_output_restores_to_null_without_affecting_other_rows(spark):
    # All cases except the first and the last two are deliberately malformed.
    cases = {
        ("<P>a<S>c<M>b", "psm"): "abc",
        ("<P>a<S>c<M>b", "spm"): None,
        ("<P>a<S>c", "psm"): None,
        ("x<P>a<S>c<M>b", "psm"): None,
        ("<P>a<M>b<S>c", "psm"): None,
        ("<P>a<S>c<M>b<M>", "psm"): None,
        ("<S>c<P>a<M>b", "other"): None,
        ("text", None): None,
        (None, "psm"): None,
        ("<S><P><M>", "spm"): "",
        ("<P>a<S>c<M>b", "plain"): "<P>a<S>c<M>b",
    }
    restored_df = FillInMiddle().restore(
        make_dataframe(spark, "output string, form string", list(cases)).coalesce(1)
    )
    assert {
        (row["output"], row["form"]): row["restored"] for row in records(restored_df)
    } == cases


@pytest.mark.parametrize(
    "sentinels", [("a", "a", "b"), ("", "a", "b"), ("aba", "c", "d"), ("ab", "bc", "d")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        FillInMiddle(sentinels=sentinels)
