"""Deliberately simple DuckDB reference implementations for testing the corpus queries that SQL can express."""

EXACT_COPIES = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_CLASSES = r"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM words
        WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
    ), shared AS (
        SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS overlap
        FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
        GROUP BY a, b
    ), links AS (
        SELECT a, b
        FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
        WHERE 100 * overlap >= 75 * (one.size + other.size - overlap)
    ), reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT doc_id, b FROM reached JOIN links ON other = a
    )
    SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
    FROM reached LEFT JOIN sizes USING (doc_id)
    GROUP BY doc_id
"""

TEXT_MEASURES = r"""
    WITH parts AS (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
            [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), places AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
    ), windows AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS three
        FROM places
        WINDOW later AS (PARTITION BY doc_id ORDER BY place)
    ), repeated AS (
        FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT place) AS places
        FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(places, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM parts LEFT JOIN covered USING (doc_id)
"""

INFILLING_DIGESTS = r"""
    WITH drawn AS (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines,
            len(lines) AS n, [('0x' || sha256('7:' || doc_id)[8 * i + 1:8 * i + 8])::BIGINT FOR i IN range(4)] AS h
        FROM documents
    ), cut AS (
        SELECT doc_id, whole, n, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
            greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
            coalesce(array_to_string(lines[1:low], ''), '') AS head,
            coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
            coalesce(array_to_string(lines[high + 1:n], ''), '') AS tail,
            CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
        FROM drawn
    )
    SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
        if(form = 'plain', NULL, length(middle)) AS middle_chars,
        sha256(CASE form WHEN 'plain' THEN whole WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
            ELSE '<S>' || tail || '<P>' || head || '<M>' || middle END) AS output_sha256,
        sha256(whole) AS restored_sha256
    FROM cut
"""
