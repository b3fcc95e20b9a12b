"""Test helpers that build synthetic text and small DataFrames. All words are made up."""

import random

from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er in an ing ed wh ly ou st".split(),
    "de": "sch ei ung ü keit ver pf ach ö tz".split(),
    "fr": "eau oi é que ment ç aux è ier lle".split(),
}


def make_vocabulary(language="en", size=600):
    rng = random.Random(language)
    return sorted({"".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(size)})


def prose(rng, words, length):
    """Generate ``length`` random words in sentences of about ten words each."""
    return " ".join(
        rng.choice(words) + "." * (rng.random() < 0.1) for _ in range(length)
    )


def table(spark, rows, schema, conflicting_columns=()):
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns({name: F.lit("extra") for name in conflicting_columns})


def make_documents(spark, rows, conflicting_columns=()):
    return table(spark, rows, "doc_id long, text string", conflicting_columns)


def collect_by_key(df, key):
    return {row[key]: row for row in df.collect()}
