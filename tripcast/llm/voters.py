"""Toxicity labeling functions: handwritten lexicons and regexes, and lexicons mined from labels."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sqrt

from tripcast.llm.batches import iter_chunks
from tripcast.llm.documents import select_id_and_text, row_key
from tripcast.llm.terms import STEM_LENGTHS, count_terms, find_term_indices

# Bounds the number of vote patterns (2 to this power), which are all collected to the driver.
MAX_LABELING_FUNCTIONS = 20

# A mined term must occur in at least three toxic texts, and at least 75% of its texts must be toxic.
_MIN_SUPPORT, _MIN_PRECISION = 3, 0.75


class LabelingFunction(NamedTuple):
    """Votes for class ``toxic`` if a text contains one of its terms or matches its RE2 pattern."""

    name: str
    terms: Sequence[str] = ()
    pattern: str | None = None
    toxic: int = 1


# Common abusive words and phrases, plus two indicators of non-toxic text.
MANUAL_LABELING_FUNCTIONS = (
    LabelingFunction(
        "insults",
        "idiot idiot* moron moron* imbecil* creti* stupi* loser loser*".split(),
    ),
    LabelingFunction(
        "contempt", "pathetic worthless disgusting despicable repulsive vile".split()
    ),
    LabelingFunction(
        "dehumanising", "scum scumbag vermin subhuman filth lowlife degenerates".split()
    ),
    LabelingFunction(
        "profanity",
        "fuck fuck* shit shitt* bitc* asshol* bastar* cunt dickhea* wanke*".split(),
    ),
    LabelingFunction(
        "german_abuse",
        "arschloch dummkopf abschaum vollidiot trottel wichser scheiße".split(),
    ),
    LabelingFunction(
        "french_abuse", "connar* salau* salope abrut* créti* ordure merde".split()
    ),
    LabelingFunction(
        "spanish_abuse",
        "gilipollas estúpid* imbéci* cabrón pendej* mierda escoria".split(),
    ),
    LabelingFunction(
        "personal_attack",
        pattern=r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|fool|stupid|dumb|suck)",
    ),
    LabelingFunction(
        "threat",
        pattern=r"(?i)\b(?:i(?:'ll| will) (?:kill|hurt|destroy) you|kill yourself|hope you die)\b",
    ),
    LabelingFunction(
        "dismissal",
        pattern=r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you|screw you)\b",
    ),
    LabelingFunction(
        "masked_profanity", pattern=r"(?i)\b(?:f[*@#]+c?k|sh[*!1]t|b[*!1]tch|[a@]\$\$)"
    ),
    LabelingFunction("shouting", pattern=r"(?:[A-Z]{3,}[ ,!]+){3}[A-Z]{3,}!"),
    LabelingFunction(
        "courtesy", "please thanks thank kindly appreciate sincerely".split(), toxic=0
    ),
    LabelingFunction("citation", pattern=r"\bet al\.|\bdoi:|\[[0-9]{1,3}\]", toxic=0),
)


def mine_labeling_functions(examples: DataFrame) -> list[LabelingFunction]:
    """Mine lexicons that predict ``label`` 1: one for words, and one per pair of stem lengths.

    High-precision terms are ranked by the Wilson lower bound of their precision. For each toxic
    text, the top-ranked term is selected, and the other lexicons only get variants of that word.
    This excludes incidental words from heavily duplicated texts. A term must be selected at least
    twice.
    """
    positives, n = col("label"), col("n")
    wilson_lower = (positives + 2 - 2 * sqrt(positives * (n - positives) / n + 1)) / (
        n + 4
    )
    candidates_df = count_terms(examples).filter(
        (positives >= _MIN_SUPPORT) & (positives >= _MIN_PRECISION * n)
    )
    ranked_terms = [
        term
        for _, term in sorted(candidates_df.select(-wilson_lower, "term").collect())
    ]
    if not ranked_terms:
        return []
    vocabulary = pa.array(ranked_terms)
    lexicon_ids = np.array(
        [len(term) // 2 if term.endswith("*") else 0 for term in ranked_terms], np.int32
    )
    prefixes = np.array(
        [term.rstrip("*")[: max(STEM_LENGTHS)] for term in ranked_terms]
    )

    def select_top_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            text_indices, term_indices, _ = find_term_indices(chunk["text"], vocabulary)
            _, first_matches = np.unique(
                text_indices << 8 | lexicon_ids[term_indices], return_index=True
            )
            top_indices = term_indices[
                np.searchsorted(text_indices, text_indices[first_matches])
            ]
            shorter, longer = np.sort(
                [prefixes[top_indices], prefixes[term_indices[first_matches]]], axis=0
            )
            yield pa.record_batch(
                {
                    "place": term_indices[first_matches][
                        np.char.startswith(longer, shorter)
                    ]
                }
            )

    toxic_df = examples.filter(positives == 1).select("text")
    counts_df = (
        toxic_df.mapInArrow(select_top_terms, "place long").groupBy("place").count()
    )
    selected_indices = sorted(
        row.place for row in counts_df.filter(col("count") > 1).collect()
    )
    return [
        LabelingFunction(
            f"mined_stems_up_to_{2 * lexicon_id}" if lexicon_id else "mined_words",
            [
                ranked_terms[index]
                for index in selected_indices
                if lexicon_ids[index] == lexicon_id
            ],
        )
        for lexicon_id in np.unique(lexicon_ids[selected_indices])
    ]


def apply_labeling_functions(
    docs: DataFrame, labeling_functions: Sequence[LabelingFunction]
) -> DataFrame:
    """Return each row's ``doc_id``, key and ``votes``, with bit ``i`` set if function ``i`` fires."""
    if len(labeling_functions) > MAX_LABELING_FUNCTIONS:
        raise ValueError(f"there can be at most {MAX_LABELING_FUNCTIONS} voters")
    mask_by_term: dict[str, int] = {}
    for bit, lf in enumerate(labeling_functions):
        mask_by_term |= {
            term: mask_by_term.get(term, 0) | 1 << bit for term in lf.terms
        }
    vocabulary = pa.array(list(mask_by_term), pa.string())
    masks = np.array(list(mask_by_term.values()), int)
    patterns = {
        bit: lf.pattern for bit, lf in enumerate(labeling_functions) if lf.pattern
    }

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            votes = np.zeros(len(chunk), np.int64)
            text_indices, term_indices, _ = find_term_indices(chunk["text"], vocabulary)
            np.bitwise_or.at(votes, text_indices, masks[term_indices])
            for bit, pattern in patterns.items():
                matches = pc.match_substring_regex(chunk["text"], pattern)
                votes[matches.to_numpy(zero_copy_only=False)] |= 1 << bit
            yield chunk.drop_columns("text").append_column("votes", pa.array(votes))

    keyed_df = select_id_and_text(docs).select("doc_id", *row_key(), "text")
    return keyed_df.mapInArrow(
        compute_votes, "doc_id long, row_id long, row_hash long, votes long"
    )


def unpack_votes(votes: np.ndarray, num_functions: int) -> np.ndarray:
    """Unpack each bitmask from :func:`apply_labeling_functions` into a row of booleans."""
    return (votes[:, None] >> np.arange(num_functions) & 1).astype(bool)
