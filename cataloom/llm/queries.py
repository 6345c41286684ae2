"""Queries that run each corpus operator with its standard settings on the tables at a location.

The tables are ``documents``, ``labels``, ``benchmark`` and ``pages``. If an operator's output is as
large as the corpus, the query returns counts and digests instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    substring_index,
    transform,
    when,
)

from cataloom.llm import toxicity, warc
from cataloom.llm.conversation_trie import Trie
from cataloom.llm.corpus import in_fold
from cataloom.llm.decontamination import find_benchmark_overlap
from cataloom.llm.exact_dedup import find_exact_duplicate_groups
from cataloom.llm.language_model import train_language_model
from cataloom.llm.mixing import mix_sources
from cataloom.llm.quality import QUALITY_THRESHOLD, QualityModel, fit_quality_model
from cataloom.llm.simhash import find_near_duplicate_groups
from cataloom.llm.substring_dedup import remove_repeated_windows
from cataloom.llm.suffix_array import remove_repeats
from cataloom.plans.staging import new_scratch_path, staging_scope

# The fold held out from each model's training data, as (number of folds, fold index).
_LABEL_HOLDOUT_FOLD = (5, 0)
_LANGUAGE_HOLDOUT_FOLD = (7, 2)

_ROWS_PER_BATCH = 10_000


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def quality_model(spark: SparkSession, location: str) -> QualityModel:
    """Train the quality classifier on the corpus labels, holding out one fifth of them."""
    train_labels = read_table(spark, location, "labels").where(
        ~in_fold(*_LABEL_HOLDOUT_FOLD)
    )
    return fit_quality_model(
        read_table(spark, location, "documents"), train_labels, ["n_chars"]
    )


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, location, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's probability of high quality and whether it meets the threshold."""
    scored = quality_model(spark, location).score(
        read_table(spark, location, "documents")
    )
    return scored.select(
        "doc_id",
        in_fold(*_LABEL_HOLDOUT_FOLD).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's log probability under models trained on 6/7 of the corpus."""
    docs = read_table(spark, location, "documents")
    is_held_out = in_fold(*_LANGUAGE_HOLDOUT_FOLD)
    model = train_language_model(docs.where(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_bytes(spark: SparkSession, location: str) -> DataFrame:
    """Summarise each document after removing long byte sequences that occur more than once."""
    return remove_repeats(read_table(spark, location, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _count(col("removed")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicate_groups(read_table(spark, location, "documents"))


EXACT_DUPLICATES_SQL = r"""
    SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = keep_id AS kept, text_sha256
    FROM (
        SELECT doc_id,
            sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
        FROM documents)
    WINDOW copies AS (PARTITION BY text_sha256)"""


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages to WARC archives, normalise them and read back each page's record."""
    seekable_path = new_scratch_path(spark)
    with staging_scope(spark):
        monolithic_path = new_scratch_path(spark)
        warc.write_archives(read_table(spark, location, "pages"), monolithic_path)
        report = warc.normalise_archives(spark, monolithic_path, seekable_path)
        if failure := report.where("error IS NOT NULL").first():
            raise warc.CorruptArchiveError(f"{failure.archive}: {failure.error}")

    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_length = col("http_headers")["content-length"].cast("long")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    computed_digest = warc.payload_digest(col("payload"))
    return warc.read_records(warc.read_index(spark, seekable_path)).select(
        warc.extract_page_id(headers["warc-record-id"]).alias("page_id"),
        when(is_revisit, declared_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(computed_digest)
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        warc.extract_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def mixed_sources(spark: SparkSession, location: str) -> DataFrame:
    """Return a shuffled, corpus-sized mix, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, location, "documents"))


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs, benchmark = (
        read_table(spark, location, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        _count(col("hit_words")).alias("n_hit"),
        _count(col("item_ids")).alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
    WITH texts AS (
        SELECT doc_id, item_id, is_item,
            regexp_extract_all(
                translate(coalesce(text, ''),
                    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (
            SELECT doc_id, text, false AS is_item FROM documents
            UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)),
    wanted AS (
        SELECT item_id,
            unnest([words[i:i + 9] FOR i IN generate_series(1, greatest(len(words) - 9, 1))])
                AS passage
        FROM texts WHERE is_item AND len(words) > 0),
    places AS (
        SELECT doc_id, place, list(word) OVER onward AS ahead
        FROM (
            SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
            FROM texts WHERE NOT is_item)
        WINDOW onward AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(passage))) AS hit
        FROM places JOIN wanted ON ahead[1] = passage[1] AND ahead[1:len(passage)] = passage)
    SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE NOT is_item)
    LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words"""


def repeated_words(spark: SparkSession, location: str) -> DataFrame:
    """Summarise each document after removing word sequences seen earlier in the corpus."""
    return remove_repeated_windows(read_table(spark, location, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_WORDS_SQL = r"""
    WITH places AS (
        SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
        FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') words FROM documents)),
    windows AS (
        SELECT *, list(word) OVER ahead AS passage FROM places
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
    judged AS (
        SELECT doc_id, place, word,
            len(passage) = 20
                AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS seen
        FROM windows),
    covered AS (
        SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
        FROM judged)
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id"""


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's toxicity score and offending spans, holding out 1/5 of the labels."""
    docs = read_table(spark, location, "documents")
    is_held_out = in_fold(*_LABEL_HOLDOUT_FOLD)
    train_labels = read_table(spark, location, "labels").where(~is_held_out)
    spans = transform("offending", lambda span: concat_ws(":", span.start, span.end))
    scored = toxicity.fit_toxicity_model(docs, train_labels).score(
        docs.select("doc_id", "text")
    )
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        array_join(spans, ",").alias("offending_spans"),
    )


def trie_report(trie: Trie) -> DataFrame:
    """Return each trie node with ``ends_sha256``, a digest of the conversation ids ending there.

    The ids are comma-separated in ascending order. They are hashed incrementally, one sorted run at
    a time, so the ids of a conversation with millions of duplicates are never all in memory.
    """

    def hash_runs(runs: Iterator[dict]) -> str:
        hasher = hashlib.sha256(next(runs)["listed"].encode())
        for run in runs:
            hasher.update(f",{run['listed']}".encode())
        return hasher.hexdigest()

    def hash_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = chain.from_iterable(batch.to_pylist() for batch in batches)
        nodes = groupby(runs, itemgetter("conv_id", "depth"))
        for rows in batched(
            ((*key, hash_runs(group)) for key, group in nodes), _ROWS_PER_BATCH
        ):
            yield pa.record_batch(
                list(map(list, zip(*rows))), ["conv_id", "depth", "ends_sha256"]
            )

    digests = (
        trie.endings.repartition("conv_id", "depth")
        .sortWithinPartitions("conv_id", "depth", get("ended", 0))
        .selectExpr(
            "conv_id",
            "depth",
            "array_join(CAST(ended AS array<string>), ',') AS listed",
        )
        .mapInArrow(hash_nodes, "conv_id long, depth long, ends_sha256 string")
    )
    fill_values = {"ends_sha256": hashlib.sha256().hexdigest()}
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").fillna(fill_values)


def _count(items: Column) -> Column:
    return size(items).cast("long")
