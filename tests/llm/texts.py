"""Test texts. All are synthetic, including the language samples and the insults."""

import random

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.session import summary_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "it's  they'll\n\nwe'd 12,5% ...?! ",
    "Straße İstanbul ÉCOLE é ﬁn ①",
    "nul\x00byte no break   wide　space  ",
    "日本語のテキスト、😀👍🏽 𠮷 привет мир",
    "▁marked ▁▁ <s></s><unk> a  <|endoftext|> b",
    "x" * 3000,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "_salt key row id node score term position document host votes rank start part block cuts"
    " pieces vector shard component_id n_tokens language draw y"
)

_SYLLABLES = {
    "en": "th ing er ly ou wh ea st",
    "de": "sch ung keit ä pf tz ei ü",
    "fr": "eau é oi aux è ç que ment",
}

# Short strings of characters that trigger special handling in tokenizers and normalisers.
tricky_text = st.lists(
    st.sampled_from([*"ab'st1.,-! \n\t\r\x00\x1c\x85  　​́é▁ﬁｶﾞ㍿´😀я", "  "]),
    max_size=24,
).map("".join)


def prose(seed: int, words: int = 60, language: str = "en") -> str:
    rng = random.Random(f"{language}{seed}")
    syllables = _SYLLABLES[language].split()
    word_syllables = (rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(words))
    return " ".join(map("".join, word_syllables))


def make_low_quality_text(seed: int) -> str:
    """Generate text with excessive symbols or repeated words."""
    words = prose(seed, 30).split()
    return (
        "$$$ ".join(words)
        if seed % 2
        else " ".join(w for w in words[:8] for _ in range(6))
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame, plus columns with conflicting names."""
    df = summary_frame(spark, rows, "doc_id long, text string").repartition(3)
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        name
        for name in [*_CONFLICTING_COLUMNS.split(), "a.b"]
        if name not in df.columns
    ]
    return df.withColumns({name: F.lit("other") for name in names})
