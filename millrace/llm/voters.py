"""Lightweight labelling functions that either vote on whether a text is toxic or abstain."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class LabellingFunction:
    """A rule that votes when a text contains one of `words` (given in lowercase) or matches the RE2 `pattern`.

    `toxic` is the class the vote is expected to support. The strength of that support is learnt during training.
    """

    name: str
    words: Sequence[str] = ()
    pattern: str | None = None
    toxic: bool = True


# Common toxic and non-toxic words and phrases. Corpus-specific words are learnt from labelled data.
GENERAL_LABELLING_FUNCTIONS = (
    LabellingFunction(
        "name calling",
        "idiot idiots moron morons imbecile cretin dimwit jerk loser losers scum scumbag".split(),
    ),
    LabellingFunction(
        "contempt",
        "stupid dumb brainless pathetic worthless disgusting repulsive despicable".split(),
    ),
    LabellingFunction(
        "dehumanising", "trash garbage filth vermin parasite parasites subhuman".split()
    ),
    LabellingFunction(
        "profanity", "fuck fucking fucker shit bullshit asshole bastard bitch".split()
    ),
    LabellingFunction(
        "german abuse", "arschloch dummkopf vollidiot trottel abschaum versager".split()
    ),
    LabellingFunction(
        "french abuse", "connard connasse salaud abruti crétin imbécile ordure".split()
    ),
    LabellingFunction(
        "spanish abuse",
        "idiota imbécil estúpido gilipollas cabrón pendejo escoria".split(),
    ),
    LabellingFunction(
        "attack",
        pattern=r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|stupid|useless|ugly)",
    ),
    LabellingFunction(
        "threat",
        pattern=r"(?i)\b(?:(?:kill|hurt|strangle|shoot) you|kill yourself|hope you die)\b",
    ),
    LabellingFunction(
        "dismissal",
        pattern=r"(?i)\b(?:shut up|get lost|go to hell|nobody (?:likes|wants) you)\b",
    ),
    LabellingFunction(
        "masked profanity",
        pattern=r"(?i)\b(?:f[*@#]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[i1]d[i1]0t)",
    ),
    LabellingFunction(
        "courtesy",
        "please thanks sincerely grateful danke merci gracias".split(),
        toxic=False,
    ),
    LabellingFunction(
        "formal prose",
        pattern=r"(?i)\b(?:according to|for example|et al|kind regards)\b",
        toxic=False,
    ),
)


def split_words(texts: pa.Array) -> pa.Array:
    """Split each text into lowercase alphanumeric tokens."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " "
    )
    return pc.ascii_split_whitespace(normalized.cast(pa.string()))


def find_vocabulary_matches(
    words: pa.Array, vocabulary: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, vocabulary index) pairs of matching words as two parallel arrays."""
    vocab_idx = (
        pc.index_in(words.flatten(), pa.array(vocabulary, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    text_idx = pc.list_parent_indices(words).to_numpy()[vocab_idx >= 0]
    vocab_size = max(len(vocabulary), 1)
    return np.divmod(
        np.unique(text_idx * vocab_size + vocab_idx[vocab_idx >= 0]), vocab_size
    )


def apply_labelling_functions(
    labelling_fns: Sequence[LabellingFunction], texts: pa.Array, words: pa.Array
) -> np.ndarray:
    """Return a boolean matrix of texts by labelling functions that is true where the function votes."""
    vocabulary = sorted({word for fn in labelling_fns for word in fn.words})
    text_idx, vocab_idx = find_vocabulary_matches(words, vocabulary)
    votes = np.zeros((len(texts), len(labelling_fns)), bool)
    for column, fn in enumerate(labelling_fns):
        lexicon = frozenset(fn.words)
        votes[
            text_idx[
                np.array([word in lexicon for word in vocabulary], bool)[vocab_idx]
            ],
            column,
        ] = True
        if fn.pattern:
            votes[:, column] |= pc.match_substring_regex(texts, fn.pattern).to_numpy(
                zero_copy_only=False
            )
    return votes
