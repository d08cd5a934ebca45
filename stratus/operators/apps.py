"""App catalog: scan, normalize, parse, de-duplicate, clean and stage.

Catalog lines arrive as text with every field a string; ``seq`` is the
line's position in the whole catalog and is the only notion of file
order the jobs use.  Two de-duplications exist and differ on purpose:
landing keeps the first line per app name, staging keeps the line with
the most installs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stratus.functions.numeric import rounded_mean
from stratus.functions.text import (blank_if_null, digits_to_long, parse_price, parse_rating, strip)

# The nine catalog fields the jobs read, in file order.
CATALOG_FIELDS = (
    "app", "category", "rating", "reviews", "installs", "app_type", "price", "content_rating", "genres",
)


def csv_scan(lines: DataFrame) -> DataFrame:
    """Catalog lines as text: ``seq`` plus the nine fields, absent fields as ''."""
    return (lines.select(F.col("row_seq").alias("seq"),
                         *[blank_if_null(F.col(c)).alias(c) for c in CATALOG_FIELDS])
            .orderBy("seq"))


def _stripped_app(lines: DataFrame) -> DataFrame:
    return lines.withColumn("app", strip(blank_if_null(F.col("app"))))


def normalize(lines: DataFrame) -> DataFrame:
    """Strip text fields, upper-case the category, drop blank app names."""
    return (lines.select(
        F.col("row_seq").alias("seq"),
        strip(blank_if_null(F.col("app"))).alias("app"),
        F.upper(strip(blank_if_null(F.col("category")))).alias("category"),
        strip(blank_if_null(F.col("app_type"))).alias("type"),
        strip(blank_if_null(F.col("content_rating"))).alias("content_rating"),
        strip(blank_if_null(F.col("genres"))).alias("genres"))
        .filter(F.col("app") != ""))


def parse_counts(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("row_seq").alias("seq"), digits_to_long(F.col("reviews")).alias("reviews"),
                        digits_to_long(F.col("installs")).alias("installs"))


def parse_prices(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("row_seq").alias("seq"), parse_price(F.col("price")).alias("price"))


def parse_ratings(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("row_seq").alias("seq"), parse_rating(F.col("rating")).alias("rating"))


def dedup_first(lines: DataFrame) -> DataFrame:
    """Per stripped app name: the first line's ``seq`` and the number of lines.

    A plain grouped ``min``/``count``: partial aggregation collapses a name
    repeated on many lines before the shuffle.
    """
    return (_stripped_app(lines).filter(F.col("app") != "")
            .groupBy("app").agg(F.min("row_seq").alias("seq"), F.count(F.lit(1)).alias("lines")))


def _top_per_key(rows: DataFrame, key: str, order) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def dedup_max_installs(rows: DataFrame, seq_col: str = "seq") -> DataFrame:
    """Per app, the row with the most installs (ties: lowest seq); apps without installs vanish."""
    return _top_per_key(rows.filter(F.col("installs").isNotNull()), "app",
                        [F.col("installs").desc(), F.col(seq_col).asc()])


def catalog_max_installs(lines: DataFrame) -> DataFrame:
    parsed = _stripped_app(lines).filter(F.col("app") != "").select(
        "app", F.col("row_seq").alias("seq"), digits_to_long(F.col("installs")).alias("installs"))
    return dedup_max_installs(parsed)


def raw_app_rows(lines: DataFrame) -> DataFrame:
    """The raw app table as the seed writes it: first line per app, fields parsed.

    The first line per name is chosen before any field is parsed, so only
    surviving lines pay for the regular expressions.
    """
    named = _stripped_app(lines).filter(F.col("app") != "")
    first = _top_per_key(named, "app", [F.col("row_seq").asc()])
    return first.select(
        "app",
        F.col("row_seq").alias("seq"),
        F.upper(strip(blank_if_null(F.col("category")))).alias("category"),
        parse_rating(F.col("rating")).alias("rating"),
        digits_to_long(F.col("reviews")).alias("reviews"),
        digits_to_long(F.col("installs")).alias("installs"),
        strip(blank_if_null(F.col("app_type"))).alias("type"),
        parse_price(F.col("price")).alias("price"),
        strip(blank_if_null(F.col("content_rating"))).alias("content_rating"),
        strip(blank_if_null(F.col("genres"))).alias("genres"),
    )


def clean(raw: DataFrame) -> DataFrame:
    """Staging values: valid ratings, positive counts, a free flag and a non-null price."""
    return raw.filter(F.col("app").isNotNull() & (F.col("app") != "")).select(
        "app",
        F.upper(strip(F.col("category"))).alias("category"),
        F.when(F.col("rating").between(1.0, 5.0), F.col("rating")).alias("rating"),
        F.when(F.col("reviews") > 0, F.col("reviews")).alias("reviews"),
        F.when(F.col("installs") > 0, F.col("installs")).alias("installs"),
        F.when((F.upper(F.col("type")) == "FREE") | (F.col("price") == 0), 1).otherwise(0).alias("is_free"),
        F.coalesce(F.col("price"), F.lit(0.0)).alias("price"),
    )


def staged_app_rows(raw: DataFrame) -> DataFrame:
    """Most-installs row per app, then cleaned: one staged row per app."""
    return clean(dedup_max_installs(raw))


def catalog_rejects(lines: DataFrame) -> DataFrame:
    """Every catalog line that does not become a staged app, with its reason.

    Blank names are rejected on their own and never grouped (they may be
    a large share of the lines).  The first line of every other name
    comes from a partial ``min`` aggregate joined back on the name, a join
    whose hot names adaptive execution splits.
    """
    named = _stripped_app(lines)
    blank = named.filter(F.col("app") == "").select(F.col("row_seq").alias("seq"), "app",
                                                    F.lit("blank_app").alias("reason"))
    real = named.filter(F.col("app") != "")
    firsts = real.groupBy("app").agg(F.min("row_seq").alias("_first"))
    reason = (F.when(F.col("row_seq") > F.col("_first"), F.lit("repeat"))
              .when(digits_to_long(F.col("installs")).isNull(), F.lit("no_installs")))
    kept = (real.join(firsts, "app").select(F.col("row_seq").alias("seq"), "app", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))
    return blank.unionByName(kept)


def category_variants(lines: DataFrame) -> DataFrame:
    variant = blank_if_null(F.col("category"))
    return (lines.groupBy(F.upper(strip(variant)).alias("category"), variant.alias("variant"))
            .agg(F.count(F.lit(1)).alias("lines")))


def duplicate_apps(lines: DataFrame) -> DataFrame:
    """App names on two or more lines and where the two de-duplications disagree."""
    parsed = _stripped_app(lines).filter(F.col("app") != "").withColumn(
        "installs_n", digits_to_long(F.col("installs")))
    best = F.when(F.col("installs_n").isNotNull(), F.struct(F.col("installs_n"), -F.col("row_seq")))
    return (parsed.groupBy("app").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("installs_n").alias("distinct_installs"),
        F.min("row_seq").alias("first_seq"),
        F.max_by("row_seq", best).alias("max_installs_seq"))
        .filter(F.col("lines") >= 2))


def index_drivers(staged: DataFrame) -> DataFrame:
    """How far each category's install index rests on its most installed app.

    Gives that app (ties: lowest name), its share of the category's
    installs, and the category's mean installs over the overall mean with
    and without it.
    """
    apps = staged.filter(F.col("installs").isNotNull())
    overall = apps.agg(F.sum("installs").alias("_all"), F.count(F.lit(1)).alias("_apps"))  # one row
    top = F.min(F.struct((-F.col("installs")).alias("less"), "app"))
    per_category = apps.filter(F.col("category").isNotNull()).groupBy("category").agg(
        top.alias("_top"), F.sum("installs").alias("_sum"), F.count(F.lit(1)).alias("_n")).join(F.broadcast(overall))
    most = -F.col("_top.less")
    index = lambda own, n, total, count: F.try_divide(F.try_divide(own, n), F.try_divide(total, count))
    return per_category.select(
        "category", F.col("_top.app").alias("app"), (most / F.col("_sum")).alias("top_share"),
        index(F.col("_sum"), F.col("_n"), F.col("_all"), F.col("_apps")).alias("install_index"),
        F.when(F.col("_n") > 1, index(F.col("_sum") - most, F.col("_n") - 1, F.col("_all") - most, F.col("_apps") - 1)).alias(
            "index_without_app"))


INDEX_DRIVERS_SQL = """
WITH held AS (SELECT * FROM stg_apps WHERE installs IS NOT NULL),
top AS (SELECT DISTINCT ON (category) category, app, installs FROM held WHERE category IS NOT NULL
        ORDER BY category, installs DESC, app),
without AS (SELECT t.category, avg(h.installs) FILTER (WHERE h.category = t.category) AS own, avg(h.installs) AS every
            FROM top t JOIN held h ON h.app <> t.app GROUP BY t.category)
SELECT t.category, t.app, t.installs / (SELECT sum(installs) FROM held h WHERE h.category = t.category) AS top_share,
       (SELECT avg(installs) FROM held h WHERE h.category = t.category) / (SELECT avg(installs) FROM held) AS install_index,
       w.own / w.every AS index_without_app
FROM top t LEFT JOIN without w USING (category)
"""


def top_apps_per_category(staged: DataFrame, k: int = 3) -> DataFrame:
    """The k most installed staged apps of each category.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so a hot category ships at most k rows per input partition.
    """
    w = Window.partitionBy("category").orderBy(
        F.col("installs").desc(), F.col("reviews").desc_nulls_last(), F.col("app").asc())
    return (staged.filter(F.col("category").isNotNull() & F.col("installs").isNotNull())
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int").alias("rank"), "app", "installs", "reviews", "rating"))


def category_price_mix(staged: DataFrame) -> DataFrame:
    """Per category of staged apps: apps, share of free apps (%, 1 dp) and mean price of paid apps (2 dp)."""
    return (staged.filter(F.col("category").isNotNull())
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("apps"),
                 F.round(F.lit(100.0) * F.avg(F.col("is_free").cast("double")), 1).alias("free_pct"),
                 rounded_mean(F.when(F.col("is_free") == 0, F.col("price")), 2).alias("avg_paid_price")))


def approx_distinct_apps(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct app names per normalized category from mergeable HLL sketches.

    Sketches combine map-side, so a hot category costs one small sketch
    per partition; small categories are counted exactly.
    """
    named = _stripped_app(lines).filter(F.col("app") != "")
    return (named.groupBy(F.upper(strip(blank_if_null(F.col("category")))).alias("category"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("app", lg_k)).alias("approx_apps")))


def approx_install_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = staged.filter(F.col("category").isNotNull() & F.col("installs").isNotNull())
    q = F.percentile_approx("installs", [0.5, 0.9], accuracy)
    return (rows.groupBy("category").agg(F.count(F.lit(1)).alias("apps"), q.alias("_q"))
            .select("category", "apps", F.col("_q")[0].alias("p50_installs"), F.col("_q")[1].alias("p90_installs")))


# ----------------------------------------------------------------------------
# SQL twins (DuckDB) over the catalog_rows table, or the staged apps as table stg_apps.

_DUCK_STRIP = "regexp_replace(coalesce({c}, ''), '^[\\s\\x{{A0}}\\x{{2000}}-\\x{{200A}}\\x{{3000}}\\x{{1680}}\\x{{202F}}\\x{{205F}}\\x{{2028}}\\x{{2029}}\\x{{85}}\\x{{1C}}-\\x{{1F}}]+|[\\s\\x{{A0}}\\x{{2000}}-\\x{{200A}}\\x{{3000}}\\x{{1680}}\\x{{202F}}\\x{{205F}}\\x{{2028}}\\x{{2029}}\\x{{85}}\\x{{1C}}-\\x{{1F}}]+$', '', 'g')"


def _s(c: str) -> str:
    return _DUCK_STRIP.format(c=c)


_DUCK_DIGITS = "TRY_CAST(nullif(regexp_replace(coalesce({c}, ''), '[^0-9]', '', 'g'), '') AS BIGINT)"
_DUCK_NUM = ("CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
             "AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END")


def _d(c: str) -> str:
    return _DUCK_DIGITS.format(c=c)


def _num(t: str) -> str:
    return _DUCK_NUM.format(t=t)


APPS_CSV_SCAN_SQL = """
SELECT row_seq AS seq, coalesce(app, '') AS app, coalesce(category, '') AS category,
       coalesce(rating, '') AS rating, coalesce(reviews, '') AS reviews, coalesce(installs, '') AS installs,
       coalesce(app_type, '') AS app_type, coalesce(price, '') AS price,
       coalesce(content_rating, '') AS content_rating, coalesce(genres, '') AS genres
FROM catalog_rows ORDER BY row_seq
"""

APPS_NORMALIZE_SQL = f"""
SELECT * FROM (
  SELECT row_seq AS seq, {_s('app')} AS app, upper({_s('category')}) AS category,
         {_s('app_type')} AS type, {_s('content_rating')} AS content_rating, {_s('genres')} AS genres
  FROM catalog_rows) WHERE app <> ''
"""

APPS_PARSE_COUNTS_SQL = f"""
SELECT row_seq AS seq, {_d('reviews')} AS reviews, {_d('installs')} AS installs FROM catalog_rows
"""

APPS_PARSE_PRICE_SQL = f"""
SELECT row_seq AS seq, coalesce({_num(_s("replace(coalesce(price, ''), '$', '')"))}, 0.0) AS price
FROM catalog_rows
"""

APPS_PARSE_RATING_SQL = f"""
SELECT seq, CASE WHEN r BETWEEN 1.0 AND 5.0 THEN r END AS rating FROM (
  SELECT row_seq AS seq, {_num(_s('rating'))} AS r FROM catalog_rows)
"""

NAMED_LINES_CTE = f"""
WITH named AS (SELECT *, {_s('app')} AS sapp FROM catalog_rows)
"""

APPS_DEDUP_FIRST_SQL = NAMED_LINES_CTE + """
SELECT sapp AS app, min(row_seq) AS seq, count(*) AS lines FROM named WHERE sapp <> '' GROUP BY sapp
"""

APPS_DEDUP_MAX_INSTALLS_SQL = NAMED_LINES_CTE + f""",
p AS (SELECT sapp AS app, row_seq AS seq, {_d('installs')} AS installs FROM named WHERE sapp <> '')
SELECT app, seq, installs FROM (
  SELECT *, row_number() OVER (PARTITION BY app ORDER BY installs DESC, seq) AS rn
  FROM p WHERE installs IS NOT NULL) WHERE rn = 1
"""

RAW_APPS_CTE = NAMED_LINES_CTE + f""",
firsts AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY sapp ORDER BY row_seq) AS rn FROM named WHERE sapp <> '')
  WHERE rn = 1),
raw_apps AS (
  SELECT sapp AS app, row_seq AS seq, upper({_s('category')}) AS category,
         CASE WHEN {_num(_s('rating'))} BETWEEN 1.0 AND 5.0 THEN {_num(_s('rating'))} END AS rating,
         {_d('reviews')} AS reviews, {_d('installs')} AS installs, {_s('app_type')} AS type,
         coalesce({_num(_s("replace(coalesce(price, ''), '$', '')"))}, 0.0) AS price,
         {_s('content_rating')} AS content_rating, {_s('genres')} AS genres
  FROM firsts)
"""

INGEST_CATALOG_SQL = RAW_APPS_CTE + """
SELECT app, seq, category, rating, reviews, installs, type, price, content_rating, genres FROM raw_apps
"""

CATALOG_REJECTS_SQL = NAMED_LINES_CTE + f""",
numbered AS (SELECT *, row_number() OVER (PARTITION BY sapp ORDER BY row_seq) AS rn FROM named)
SELECT * FROM (
  SELECT row_seq AS seq, sapp AS app,
         CASE WHEN sapp = '' THEN 'blank_app' WHEN rn > 1 THEN 'repeat'
              WHEN {_d('installs')} IS NULL THEN 'no_installs' END AS reason
  FROM numbered) WHERE reason IS NOT NULL
"""

CATEGORY_VARIANTS_SQL = f"""
SELECT upper({_s('category')}) AS category, coalesce(category, '') AS variant, count(*) AS lines
FROM catalog_rows GROUP BY ALL
"""

CATALOG_DUPLICATE_APPS_SQL = NAMED_LINES_CTE + f""",
p AS (SELECT sapp AS app, row_seq, {_d('installs')} AS inst FROM named WHERE sapp <> ''),
best AS (SELECT app, row_seq AS max_installs_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY app ORDER BY inst DESC, row_seq) AS rn
  FROM p WHERE inst IS NOT NULL) WHERE rn = 1)
SELECT g.app, g.lines, g.distinct_installs, g.first_seq, b.max_installs_seq FROM (
  SELECT app, count(*) AS lines, count(DISTINCT inst) AS distinct_installs, min(row_seq) AS first_seq
  FROM p GROUP BY app HAVING count(*) >= 2) g LEFT JOIN best b ON g.app = b.app
"""

TOP_APPS_PER_CATEGORY_SQL = """
SELECT category, CAST(rank AS INTEGER) AS rank, app, installs, reviews, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY category
                               ORDER BY installs DESC, reviews DESC NULLS LAST, app) AS rank
  FROM stg_apps WHERE category IS NOT NULL AND installs IS NOT NULL) WHERE rank <= 3
"""

CATEGORY_PRICE_MIX_SQL = """
SELECT category, count(*) AS apps,
       CAST(round((100.0 * avg(is_free::DOUBLE))::VARCHAR::DECIMAL(38,18), 1) AS DOUBLE) AS free_pct,
       CAST(round(avg(CASE WHEN is_free = 0 THEN price::DECIMAL(38,10) END)::VARCHAR::DECIMAL(38,18), 2) AS DOUBLE)
         AS avg_paid_price
FROM stg_apps WHERE category IS NOT NULL GROUP BY category
"""
