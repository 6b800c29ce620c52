"""Search jobs: the index from stored batches, query checks, k-NN and prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators import examples as ex
from payscope.operators import index as ix
from payscope.operators import queries as qs
from payscope.operators.knn import knn_join
from payscope.schemas import INDEX_ENCODER, INDEX_WIDTH
from payscope.session import cut_lineage, run_dir
from payscope.sources.tables import read_table


def search_index(spark: SparkSession, data_dir: str, fraud_only: bool = False, index_root: str | None = None,
                 encoder: str = INDEX_ENCODER) -> DataFrame:
    """Valid index rows of the stored batches; with ``fraud_only``, only ids labelled fraud.

    With ``index_root`` the rows come from a built index instead, which is
    refused unless it was built with ``encoder`` (the queries' encoder).
    """
    if index_root is not None:
        from payscope.sources.store import load_index

        idx = load_index(spark, index_root, encoder).select("transaction_id", "embedding")
    else:
        idx = ix.valid_rows(read_table(spark, data_dir, "embedding_batches")).select("transaction_id", "embedding")
    if fraud_only:
        fraud_ids = (
            read_table(spark, data_dir, "transactions")
            .where(F.col("is_fraud") == 1)
            .select("transaction_id")
            .distinct()
        )
        idx = idx.join(fraud_ids, "transaction_id", "left_semi")
    return idx


def search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return qs.valid_queries(read_table(spark, data_dir, "fraud_queries"), INDEX_ENCODER, INDEX_WIDTH)


def nearest(spark: SparkSession, data_dir: str, k: int = 5, fraud_only: bool = False) -> DataFrame:
    """Top-k index rows per valid query."""
    return knn_join(search_queries(spark, data_dir), search_index(spark, data_dir, fraud_only), k=k)


def knn_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k nearest index rows of every valid query (squared distance, ties by id)."""
    return nearest(spark, data_dir, k)


def knn_search_fraud_only(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Like knn_search, over index rows whose id is labelled fraud."""
    return nearest(spark, data_dir, k, fraud_only=True)


def hit_texts(spark: SparkSession, data_dir: str, hits: DataFrame) -> DataFrame:
    """The id-to-text map restricted to the hit ids.

    The hits are few (queries x k), so the stored batches are semi-joined with
    them before the per-id aggregation instead of aggregating the whole store.
    """
    ids = hits.select("transaction_id").distinct()
    batches = read_table(spark, data_dir, "embedding_batches").select("transaction_id", "batch_id", "text")
    return ix.id_to_text(batches.join(ids, "transaction_id", "left_semi"))


def searched(spark: SparkSession, data_dir: str, k: int = 5, fraud_only: bool = False):
    """Valid queries and their hits, both checkpointed so later steps reuse them without recomputing."""
    queries = cut_lineage(search_queries(spark, data_dir))
    hits = cut_lineage(knn_join(queries, search_index(spark, data_dir, fraud_only), k=k))
    return queries, hits


def lookup_examples(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The stored text of every hit; hits without text are dropped."""
    _queries, hits = searched(spark, data_dir, k)
    return ex.lookup_examples(hits, hit_texts(spark, data_dir, hits))


def collect_examples(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per valid query: its example texts in rank order and their joined string."""
    queries, hits = searched(spark, data_dir, k)
    return ex.collect_examples(queries, ex.lookup_examples(hits, hit_texts(spark, data_dir, hits)))


def prompts_for(spark: SparkSession, data_dir: str, k: int = 5, fraud_only: bool = False,
                template: str = "inline") -> DataFrame:
    """Valid queries with their k nearest examples (as text) and the prompt about them."""
    queries, hits = searched(spark, data_dir, k, fraud_only)
    collected = ex.collect_examples(queries, ex.lookup_examples(hits, hit_texts(spark, data_dir, hits)))
    return ex.prompts(queries, collected, template)


def similar_transactions_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid query with its five nearest examples as text and the prompt about them."""
    return prompts_for(spark, data_dir)


def similar_fraud_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompts built from each query's nearest fraud-labelled examples."""
    return prompts_for(spark, data_dir, fraud_only=True)


def neighbour_fraud_share(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per valid query: hits, hits labelled fraud, and their share."""
    hits = nearest(spark, data_dir, k)
    fraud_ids = (
        read_table(spark, data_dir, "transactions")
        .where(F.col("is_fraud") == 1)
        .select("transaction_id")
        .distinct()
        .withColumn("fraud", F.lit(1))
    )
    flagged = hits.join(fraud_ids, "transaction_id", "left")
    per_query = flagged.groupBy("query_id").agg(
        F.count(F.lit(1)).cast("int").alias("neighbours"),
        F.count("fraud").cast("int").alias("fraud_neighbours"),
    )
    return (
        search_queries(spark, data_dir)
        .select("query_id")
        .join(per_query, "query_id", "left")
        .select(
            "query_id",
            F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
            F.coalesce("fraud_neighbours", F.lit(0)).alias("fraud_neighbours"),
        )
        .withColumn("fraud_share", F.try_divide(F.col("fraud_neighbours").cast("double"), F.col("neighbours")))
    )


def index_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five nearest other ids of every indexed id, over the current vector per id."""
    current = ix.current_vectors(ix.valid_rows(read_table(spark, data_dir, "embedding_batches")))
    hits = knn_join(None, cut_lineage(current.select("transaction_id", "embedding")), k=k, exclude_self=True)
    return hits.select(
        F.col("query_id").alias("transaction_id"), "rank", F.col("transaction_id").alias("neighbour_id"), "distance"
    )


def search_with_built_index(spark: SparkSession, data_dir: str, index_root: str | None = None,
                            encoder: str = INDEX_ENCODER, k: int = 5) -> DataFrame:
    """The k nearest rows of a stored index for every valid query, with their texts from the index's own map.

    `index_root` is a folder that `build_index` wrote; without one, an index is
    built first. The raw batches are not read. An index whose recorded encoder
    is not `encoder` is refused. Hits without a stored text have a null one.
    """
    from payscope.sources.store import build_index, load_index

    if index_root is None:
        index_root = run_dir(spark, "vector_index")
        build_index(read_table(spark, data_dir, "embedding_batches"), index_root)
    rows = load_index(spark, index_root, encoder).select("transaction_id", "embedding")
    queries = qs.valid_queries(read_table(spark, data_dir, "fraud_queries"), encoder, INDEX_WIDTH)
    hits = knn_join(queries, rows, k=k)
    return hits.join(ix.load_id_to_text(spark, f"{index_root}/id_to_text"), "transaction_id", "left").select(
        "query_id", "rank", "transaction_id", "distance", "text"
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each rated (query, transaction) with its latest rating, 1 where ratings of one moment differ; skipped ones are left out."""
    return (
        ratings.where(F.col("relevant").isin(0, 1))
        .groupBy("query_id", "transaction_id")
        .agg(F.max(F.struct("rated_at", "relevant"))["relevant"].alias("relevant"))
    )


def search_quality(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per rated query: how many of the transactions that analysts found relevant are among its k nearest.

    `unrated` counts hits that nobody rated, `first_rank` is that of the first
    relevant hit. Queries that cannot be searched have no hits.
    """
    known = read_table(spark, data_dir, "fraud_queries").select("query_id").distinct()
    ratings = latest_ratings(read_table(spark, data_dir, "example_ratings")).join(known, "query_id", "left_semi")
    hits = nearest(spark, data_dir, k).groupBy("query_id", "transaction_id").agg(F.min("rank").alias("rank"))
    both = ratings.join(hits, ["query_id", "transaction_id"], "full")
    useful = F.col("relevant") == 1
    return (
        both.groupBy("query_id")
        .agg(
            F.count("relevant").alias("rated"),
            F.count(F.when(useful, 1)).alias("relevant"),
            F.count(F.when(useful, F.col("rank"))).alias("found"),
            F.count(F.when(F.col("relevant").isNull(), 1)).alias("unrated"),
            F.min(F.when(useful, F.col("rank"))).alias("first_rank"),
        )
        .where("rated > 0")
        .select("query_id", "relevant", "found", "unrated", F.try_divide("found", "relevant").alias("recall"), "first_rank")
    )


def validate_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every distinct query; rejected ones are written to a quarantine with their reason."""
    checked = qs.checked_queries(read_table(spark, data_dir, "fraud_queries"))
    root = run_dir(spark, "query_checks")
    checked.where(F.col("reason").isNotNull()).drop("embedding").write.parquet(f"{root}/quarantine")
    return checked.select("query_id", F.col("reason").isNull().alias("valid"), "reason")


def dedupe_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per query_id, client retries collapsed."""
    return qs.dedupe_queries(read_table(spark, data_dir, "fraud_queries"))


def ivf_lists(spark: SparkSession, data_dir: str) -> str:
    """The IVF lists of the index (valid rows of the stored batches), built once per version of the batches.

    The lists live under the shared folder in a folder named after a digest
    of the batch files; a later search of the same files reuses them, so it
    reads only the lists it probes. The centroids are written last, so their
    commit marker says the lists are complete; lists of a stopped build are
    left alone and made anew beside it.
    """
    from payscope.operators.ann import build_ivf
    from payscope.session import shared_dir
    from payscope.sources.store import committed_versions, fingerprint, next_version, version_path
    from payscope.sources.tables import table_path

    key = fingerprint(spark, table_path(data_dir, "embedding_batches"))
    root = f"{shared_dir(spark).rstrip('/')}/ivf-{key}"
    complete = committed_versions(spark, root, "centroids/_SUCCESS")
    if complete:
        return version_path(root, complete[-1])
    path = version_path(root, next_version(spark, root))
    build_ivf(search_index(spark, data_dir), path)
    return path


def approx_knn_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """About the five nearest index rows per valid query, reading only the probed IVF lists."""
    from payscope.operators.ann import ivf_search

    return ivf_search(search_queries(spark, data_dir), ivf_lists(spark, data_dir), k=k)


def approx_index_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """About the five nearest other ids of every indexed id, over the current vector per id."""
    from payscope.operators.ann import build_ivf, ivf_search

    current = ix.current_vectors(ix.valid_rows(read_table(spark, data_dir, "embedding_batches")))
    root = run_dir(spark, "ivf_current")
    build_ivf(current.select("transaction_id", "embedding"), root)
    queries = current.select(F.col("transaction_id").alias("query_id"), F.col("embedding").alias("qvec"))
    hits = ivf_search(queries, root, k=k, exclude_self=True)
    return hits.select(
        F.col("query_id").alias("transaction_id"), "rank", F.col("transaction_id").alias("neighbour_id"), "distance"
    )


def fraud_neighbour_lift(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Do fraud transactions sit near other fraud in the index?

    Over indexed ids labelled fraud (an id with any transactions row with
    is_fraud = 1): their k nearest other ids, how many of those are fraud, and
    that rate against the index's base fraud rate. A lift near 1 means the
    examples the prompt calls "past fraud" carry no fraud signal.
    """
    fraud = (
        read_table(spark, data_dir, "transactions")
        .where(F.col("is_fraud") == 1)
        .select("transaction_id")
        .distinct()
        .withColumn("fraud", F.lit(1))
    )
    current = ix.current_vectors(ix.valid_rows(read_table(spark, data_dir, "embedding_batches")))
    asked = current.join(fraud, "transaction_id", "left_semi").select(
        F.col("transaction_id").alias("query_id"), F.col("embedding").alias("qvec")
    )
    hits = knn_join(asked, current.select("transaction_id", "embedding"), k=k, exclude_self=True)
    ids = current.select("transaction_id")
    # Index ids and fraud ids' hits, tagged and counted in one aggregate.
    id_rows = ids.join(fraud, "transaction_id", "left").select(F.lit("id").alias("kind"), "fraud")
    hit_rows = (
        hits.join(fraud, "transaction_id", "left")
        .select(F.lit("hit").alias("kind"), "fraud")
    )
    counts = id_rows.unionByName(hit_rows).agg(
        F.count(F.when(F.col("kind") == "id", 1)).alias("ids"),
        F.count(F.when((F.col("kind") == "id") & F.col("fraud").isNotNull(), 1)).alias("fraud_ids"),
        F.count(F.when(F.col("kind") == "hit", 1)).alias("neighbours"),
        F.count(F.when((F.col("kind") == "hit") & F.col("fraud").isNotNull(), 1)).alias("fraud_neighbours"),
    )
    return counts.select(
        "fraud_ids",
        "neighbours",
        "fraud_neighbours",
        F.try_divide(F.col("fraud_neighbours").cast("double"), F.col("neighbours")).alias("neighbour_fraud_rate"),
        F.try_divide(F.col("fraud_ids").cast("double"), F.col("ids")).alias("base_fraud_rate"),
    ).withColumn("lift", F.try_divide(F.col("neighbour_fraud_rate"), F.col("base_fraud_rate")))


def neighbour_category_agreement(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Do a query's nearest examples share the category the query names?

    The queries carry no fraud label, so agreement on category is the signal
    the tables offer for retrieval quality. Per valid query whose text names a
    category (the first category word, any case): its example texts, how many
    name the same category, and that share (null without examples).
    """
    from payscope.operators.generate import CATEGORIES

    pattern = r"(?i)\b(" + "|".join(CATEGORIES) + r")\b"
    queries, hits = searched(spark, data_dir, k)
    examples = ex.lookup_examples(hits, hit_texts(spark, data_dir, hits))
    named = queries.select("query_id", F.lower(F.regexp_extract("transaction", pattern, 1)).alias("category")).where(
        F.col("category") != ""
    )
    found = examples.select("query_id", F.lower(F.regexp_extract("text", pattern, 1)).alias("example_category"))
    return (
        named.join(found, "query_id", "left")
        .groupBy("query_id", "category")
        .agg(
            F.count("example_category").alias("examples"),
            F.count(F.when(F.col("example_category") == F.col("category"), 1)).alias("same_category"),
        )
        .withColumn("share", F.try_divide(F.col("same_category").cast("double"), F.col("examples")))
    )
