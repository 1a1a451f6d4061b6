"""Queries that run the corpus operators with production parameters on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from railgauge.llm.importance import SamplingConfig, HashedNgramFeatures, resample
from railgauge.llm.jaccard import jaccard_components
from railgauge.llm.language import learn_profiles, with_language
from railgauge.llm.lexical_search import RankingConfig, index_terms, rank_documents
from railgauge.llm.mixing import Mixture, lookup, mix
from railgauge.llm.pieces import encode_documents, load_model
from railgauge.llm.search import build_index, search
from railgauge.llm.secret_scan import with_secrets
from railgauge.llm.sharding import assign_shards
from railgauge.llm.site_templates import with_main_text

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
QUERY_EVERY = 50

# Training mixture configuration. Sources not listed under a domain default to "web".
DOMAIN_SOURCES = {
    "news": ("src10", "src11", "src12", "src13", "src14", "src15"),
    "books": ("src16", "src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "news": 0.25, "books": 0.25}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.01
CORPUS_SHARE = 0.8

SIMILAR_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS term FROM documents
), postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS length,
           count(*) OVER (PARTITION BY term) AS holders
    FROM words GROUP BY doc_id, term
), corpus AS (
    SELECT count(*) AS n, (SELECT count(*) FROM words) / count(*) AS mean_length FROM documents
), scores AS (
    SELECT q.doc_id AS query_id, d.doc_id,
           round(sum(ln(1 + (n - d.holders + 0.5) / (d.holders + 0.5))
               * d.tf * 2.2 / (d.tf + 1.2 * (0.25 + 0.75 * d.length / mean_length))), 6) AS score
    FROM postings q JOIN postings d USING (term), corpus
    WHERE q.doc_id % 50 = 0 GROUP BY ALL
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 10
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
                                      lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
"""

_LOWER_CASED = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_EACH_WORD = (
    rf"unnest(regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'))"
)

BENCHMARK_MATCHES_SQL = f"""
WITH words AS (
    SELECT doc_id, {_EACH_WORD} AS term FROM documents
), postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS length,
           count(*) OVER (PARTITION BY term) AS holders
    FROM words GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, count(*) AS n_words FROM words
), asked AS (
    SELECT DISTINCT item_id, {_EACH_WORD} AS term FROM benchmark
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * holders + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * length * n_docs // n_words)))
    )::BIGINT AS score
    FROM asked JOIN postings USING (term), corpus GROUP BY ALL
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def domain() -> Column:
    """Map a document's ``source`` to its domain."""
    domain_by_source = {
        source: name for name, sources in DOMAIN_SOURCES.items() for source in sources
    }
    return lookup("source", domain_by_source, "web")


def training_mixture(max_epochs: float, domain_column: str = "domain") -> Mixture:
    """Build a mixture weighted by domain and language, with equal source weights within each."""
    levels = {
        domain_column: lookup(domain_column, DOMAIN_WEIGHTS, 0.0),
        "lang": lookup("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        "source": lit(1.0),
    }
    return Mixture(levels, corpus_share=CORPUS_SHARE, max_epochs=max_epochs)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. The balancing strategy (``law``) is by row count."""
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (zeroifnull(octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(doc_stats, SHARDS, doc_stats.columns).select(
        *doc_stats.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained without the 25% ``held_out`` split."""
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    profiles = learn_profiles(docs.filter("NOT held_out"))
    return with_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and count the site template and markup characters removed."""
    extracted = with_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "template_chars", "markup_chars"
    )


def dropout_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with BPE dropout and report whether the ids decode to its text."""
    return encode_documents(read_table(spark, data_dir, "documents"), load_model())


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and epoch in the training mixture, up to two epochs per source."""
    docs = read_table(spark, data_dir, "documents").withColumn("domain", domain())
    return mix(docs, training_mixture(max_epochs=2)).select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens", "taken_tokens"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 corpus matches for every 50th document, using its full text as the query."""
    docs = read_table(spark, data_dir, "documents")
    queries = docs.filter(col("doc_id") % QUERY_EVERY == 0)
    return search(
        build_index(docs), queries.select(col("doc_id").alias("query_id"), "text")
    )


def benchmark_importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark importance weight, and its rank if in the 10% sample."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    config = SamplingConfig(percent=10, min_words=20, seed=2024)
    return resample(
        docs, target, HashedNgramFeatures(longest=1, buckets=10_000), config
    ).drop("n_words")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of each document's credential parts, and a digest of the strong ones only.

    A strong part's span covers its full match, so an assignment's span starts at the variable name.
    """

    def to_span(finding: Column) -> Column:
        is_strong = finding["partner_start"].isNull()
        start = when(is_strong, finding["match_start"]).otherwise(finding["start"])
        return finding.withField("start", start)

    def format_spans(findings: Column | str) -> Column:
        spans = sort_array(transform(findings, to_span))
        formatted = transform(
            spans, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(formatted, ",")

    def count_findings(kind: str) -> Column:
        return size(F.filter("secrets", lambda finding: finding["kind"] == kind)).cast(
            "long"
        )

    strong_findings = F.filter(
        "secrets", lambda finding: finding["partner_start"].isNull()
    )
    return with_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            count_findings(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ],
        sha2(format_spans(strong_findings), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 matching documents in the corpus for each benchmark item."""
    index = index_terms(read_table(spark, data_dir, "documents"))
    queries = read_table(spark, data_dir, "benchmark").selectExpr(
        "item_id AS query_id", "text"
    )
    config = RankingConfig(k=50, k1_tenths=20, b_percent=50)
    return rank_documents(index, queries, config).withColumnRenamed(
        "query_id", "item_id"
    )
