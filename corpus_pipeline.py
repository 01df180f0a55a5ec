"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes `(spark, docs, sf_dir)`. Its output is written to Parquet and read back as the
next stage's `docs`. All stages but the last return the `documents` schema and drop extra columns.
Every stage returns an empty table for empty input, and processes texts without truncation.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, nullif, when

from sendscope.llm.encoding import encode
from sendscope.llm.language import UNDETERMINED, fit_language_model, identify_language
from sendscope.llm.mixing import plan_mix
from sendscope.llm.near_duplicates import drop_near_duplicates
from sendscope.llm.queries import TRAINING_MIX, read_table, load_default_piece_model
from sendscope.llm.substrings import remove_repeated_passages
from sendscope.sources.scratch import ScratchDir, materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop documents that match no language.

    Null texts and texts without letters are also dropped. A null `lang` is filled with the
    prediction. Duplicate rows get the same result.
    """
    predictions = identify_language(docs.select(*COLUMNS), fit_language_model(docs))
    lang = coalesce("lang", nullif("lang_pred", lit(UNDETERMINED)))
    return predictions.filter("NOT rejected").withColumn("lang", lang).select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Rows with a null id are dropped and each id is kept once. Null or blank texts are never treated
    as duplicates.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each repeated passage of 20 words or more.

    `n_chars` is recomputed for shortened documents, and those with no words left are dropped. All
    other rows are unchanged, including null texts and null ids. Duplicate rows get the same result.
    """
    deduplicated = remove_repeated_passages(docs.select(*COLUMNS))
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    remaining = deduplicated.filter("n_removed = 0 OR n_removed < n_words")
    return remaining.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to meet each source's target. A document sampled twice has two rows.

    A null source is treated as its own source, texts without words are never sampled, and
    duplicate input rows count once.
    """
    docs = docs.select(*COLUMNS)
    return (
        plan_mix(docs, replace(TRAINING_MIX, exact=False)).apply(docs).select(*COLUMNS)
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, verified by decoding. A null text has no tokens."""
    return encode(docs.select(*COLUMNS), load_default_piece_model(), verify=True).drop(
        "text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each intermediate result is written to shared storage and deleted once the next stage has
    written its output.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        scratch_dirs = [
            stack.enter_context(ScratchDir(spark)) for _ in intermediate_stages
        ]
        for index, stage in enumerate(intermediate_stages):
            docs = scratch_dirs[index].materialize(stage(spark, docs, sf_dir))
            if index:
                scratch_dirs[index - 1].discard()
        return materialize(final_stage(spark, docs, sf_dir))
