"""Helpers for building small synthetic corpora."""

import random

from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = "ka lo mi ren tus or an vé ül sha ne dri po".split()

# Extra input columns that share names with the operators' internal columns and must not interfere with them.
CONFLICTING_COLUMNS = (
    "identity content row queue size target position positions score predicted fingerprint first spans "
    "label weight lone trigger length lot place parts slot piece site host keep _slice _place"
).split()


def generate_text(seed, num_words):
    """Generate sentences of synthetic words with occasional line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) + sep for sep in separators
    ).strip()


def edge_case_rows():
    """Return rows with null, blank and long texts, special characters, a null id, and duplicate ids and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "É́ ΟΔΟΣ İ 🚲  x   y\x00z\x1c <|endoftext|> it's 3.14"),
        (5, generate_text("long", 40_000)),
        (None, generate_text("nameless", 60)),
        (-7, generate_text("one", 50)),
        (-7, generate_text("other", 50)),
        *[(8, generate_text("twice", 70))] * 2,
    ]


def make_documents_df(spark, rows, schema="doc_id long, text string"):
    return make_df(spark, schema, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def sort_rows(rows):
    """Sort tuples with nulls first, matching :func:`tests.support.collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
