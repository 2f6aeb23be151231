"""A training corpus from raw documents: filter, deduplicate, pack.

Each stage takes the session, the documents that the stage before it left, and
the folder of the other tables. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import language, line_dedup, near_duplicates, packing, queries, toxicity
from kestrel.session import table_path, work_path


#: Stricter than for scoring: a text must be more likely toxic than not to be thrown away.
TOXIC_FROM = 0.5


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents with numbered columns, so that results can't clash with them, and each column's number."""
    plain = docs.toDF(*(f"own_{i}" for i in range(len(docs.columns))))
    return plain, dict(zip(docs.columns, plain.columns))


def _named(rows: DataFrame, own: dict[str, str]) -> DataFrame:
    return rows.select(*(F.col(number).alias(name) for name, number in own.items()))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are likely toxic, as all labelled ones show it.

    A null text counts as empty and stays; repeated rows are treated alike.
    """
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = toxicity.learn_toxicity(docs, labels)
    plain, own = _numbered(docs)
    return _named(toxicity.score_toxicity(plain, model, TOXIC_FROM, own["text"]).where("predicted = 0"), own)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents in none of the labelled ones' languages; all stay if none is labelled.

    Null texts and those without a letter are in no language; repeated rows are treated alike.
    """
    model = language.learn_languages(docs)
    if not model.languages:
        return docs
    least = language.learn_least_fit(docs, model)
    plain, own = _numbered(docs)
    found = language.identify_language(plain, model, own["text"], with_fit=True)
    return _named(found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("fit") >= least)), own)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a line that many documents share only where it occurs first; ``n_chars``, if present, follows.

    All documents stay, null and empty texts as they are.
    """
    plain, own = _numbered(docs)
    left = line_dedup.drop_repeated_lines(plain, queries.REPEATED_IN, keep_first=True, text=own["text"], key=own["doc_id"])
    if "n_chars" in own:
        left = left.withColumn(own["n_chars"], F.length(own["text"]).cast(docs.schema["n_chars"].dataType))
    return _named(left, own)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; null texts stay, and one of rows equal in id and text."""
    return near_duplicates.keep_one_of_each_class(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences, with their token ids; a null text is empty."""
    tokenizer = queries.read_tokenizer("word_bpe_49k.json").decode()
    return packing.pack_documents(docs, tokenizer, queries.SEQUENCE_END, queries.SEQUENCE_TOKENS, keep=["doc_id"], with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("repeated lines", drop_boilerplate),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each one's result is written to the session's shared folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
