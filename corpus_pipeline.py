"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory of the corpus tables. All but the last preserve the schema of ``docs``,
including any extra columns. Long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.llm.decontamination import drop_contaminated
from draftlens.llm.mixing import CorpusMixer
from draftlens.llm.near_duplicates import drop_near_duplicates
from draftlens.llm.queries import pack_into_shared_folder, source_targets
from draftlens.llm.tables import read_corpus, read_table
from draftlens.llm.toxicity import fit_toxicity_model
from draftlens.scaling.workspace import make_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir`` and drop the rows it predicts to be toxic.

    Predictions depend only on the text, so duplicate rows get the same result. Null and empty texts are non-toxic.
    """
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates (80% similarity on five-word shingles).

    Rows with the same id and text are deduplicated. Null texts and texts with no words never match another text.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least half of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that each source reaches its target weight.

    Upsampled rows keep their id. A null source is treated as its own source, and a null text counts as zero words.
    """
    mixer = CorpusMixer(docs)
    return mixer.mix({"source": source_targets(mixer.sizes("source"))})


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into sequences. Null or empty text yields only an EOS token."""
    return pack_into_shared_folder(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result in the shared scratch directory."""
    scratch_dir = make_scratch_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    *filter_stages, (_, last_stage) = STAGES
    for name, stage in filter_stages:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    return last_stage(spark, docs, sf_dir)
