"""Pipeline that filters, deduplicates, decontaminates and mixes raw documents into training data.

Each stage takes a session, the previous stage's output and the data directory. The first three
stages only filter rows. See each stage's underlying operator for how null, empty and duplicate
rows are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from openbell.llm.decontamination import drop_contaminated
from openbell.llm.jaccard_join import drop_near_duplicates
from openbell.llm.mixing import mix_documents
from openbell.llm.plans import RECIPE, fit_quality_model, read_corpus_table, with_domain
from openbell.llm.quality import drop_low_quality
from openbell.sources.files import materialize, scratch, write_once


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a model fitted on the labelled documents in `sf_dir`."""
    return drop_low_quality(docs, fit_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the default recipe, returning one row per document and epoch."""
    return mix_documents(with_domain(docs), RECIPE)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, staging intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with scratch(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def run_resumable(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Like `run`, but save each stage's output in `out_dir` under the stage name.

    An output is committed only once complete, so a rerun with the same `out_dir` resumes after
    the last completed stage. Use a different `out_dir` for different inputs.
    """
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{out_dir}/{name}"
        write_once(
            spark,
            path,
            lambda tmp_path: stage(spark, docs, sf_dir).write.parquet(tmp_path),
        )
        docs = spark.read.parquet(path)
    return docs
