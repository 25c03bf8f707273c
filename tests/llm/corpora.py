"""Small synthetic test corpora with words generated from random syllables."""

import random

import pyarrow as pa

from tests.support import table

SYLLABLES = {
    "north": ["ka", "ki", "kut", "ta", "tik", "rak", "sk"],
    "south": ["lo", "lu", "mo", "ña", "olé", "mum", "b"],
    "east": ["же", "на", "при", "ст", "ов"],
}
# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["grobble", "snarfle", "blurgh", "fnord"]
# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "row identity keeper node region size origin shard count draw fold score label offset block "
    "first text_sha256 a.b"
).split()


def generate_text(seed, num_words, lang="north"):
    """Generate text with a few frequent words and a long tail of rare ones."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Replace `num_edits` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def insert_toxic_words(text, seed):
    """Insert three consecutive toxic words at a random position."""
    rng, words = random.Random(seed), text.split(" ")
    index = rng.randrange(len(words))
    return " ".join([*words[:index], *rng.choices(TOXIC_WORDS, k=3), *words[index:]])


def documents(spark, rows, extra_schema=""):
    """Build a multi-partition DataFrame with `doc_id`, `text`, extra and conflicting columns."""
    rows = rows.items() if isinstance(rows, dict) else rows
    return add_conflicting_columns(
        table(
            spark,
            ", ".join(filter(None, ["doc_id long, text string", extra_schema])),
            rows,
        )
    )


def add_conflicting_columns(df):
    exprs = [
        f"'clutter' AS `{name}`"
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.selectExpr("*", *exprs).repartition(3)


def strings(texts):
    return pa.array(texts, pa.string())
