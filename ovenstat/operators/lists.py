"""General operators over comma-separated id lists.

All of them work row by row (explode, higher-order functions) or per small
group, so nothing is ever gathered into one whole-table string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenstat.functions.lists import (
    PARSE_ID_LIST_SQL,
    list_pieces,
    parse_id_list,
    piece_count,
    strip_token,
    token_id,
)


def explode_id_list(df: DataFrame, col: str, keys: tuple[str, ...] = ("order_id",)) -> DataFrame:
    """One row per kept id of list column ``col``: ``keys``, ``pos`` (from 1) and ``id``."""
    return df.select(
        *keys, F.posexplode(parse_id_list(col)).alias("pos0", "id")
    ).select(*keys, (F.col("pos0") + 1).cast("int").alias("pos"), "id")


def split_list_by_ordinal(df: DataFrame, col: str, keys: tuple[str, ...] = ("order_id",)) -> DataFrame:
    """Pair every non-empty list with the ordinals 1..k and return each n-th token as text.

    ``k`` is the number of comma-separated pieces; blank and junk tokens are
    kept, only stripped of spaces and tabs.  The ordinals are generated per
    row, so the longest list sets no limit and no join is needed.
    """
    lists = df.where(F.col(col).isNotNull() & (F.col(col) != ""))
    paired = lists.select(
        *keys,
        list_pieces(col).alias("pieces"),
        F.explode(F.sequence(F.lit(1), piece_count(col))).alias("num"),
    )
    return paired.select(
        *keys,
        F.col("num").cast("int").alias("num"),
        strip_token(F.element_at("pieces", F.col("num"))).alias("token"),
    )


def split_list_recursive(recipes: DataFrame, key: str = "pizza_id", col: str = "toppings") -> DataFrame:
    """Peel one token per step off each list with a recursive CTE.

    The recursion depth equals the longest list and the recursion yields one
    row per piece, so both are counted first: the level limit is set to the
    depth and the session's recursion row limit is raised (never lowered) above
    the piece count, so no list is ever cut short.  Kept tokens follow list
    parsing.  Each recursion step is a separate Spark job, which suits
    dimension tables such as recipes; fact-table lists are parsed in one pass
    by :func:`explode_id_list`.
    """
    spark = recipes.sparkSession
    sizes = recipes.agg(F.max(piece_count(col)).alias("depth"), F.sum(piece_count(col)).alias("rows")).first()
    depth = sizes["depth"] or 1
    row_limit_key = "spark.sql.cteRecursionRowLimit"
    needed = (sizes["rows"] or 0) + 1
    if int(spark.conf.get(row_limit_key)) < needed:
        spark.conf.set(row_limit_key, str(needed))
    peeled = spark.sql(
        f"""
        WITH RECURSIVE peel MAX RECURSION LEVEL {int(depth) + 1} AS (
          SELECT {key} AS k, substring_index({col}, ',', 1) AS token,
                 CASE WHEN instr({col}, ',') > 0 THEN substr({col}, instr({col}, ',') + 1) END AS rest
          FROM {{recipes}} WHERE {col} IS NOT NULL
          UNION ALL
          SELECT k, substring_index(rest, ',', 1),
                 CASE WHEN instr(rest, ',') > 0 THEN substr(rest, instr(rest, ',') + 1) END
          FROM peel WHERE rest IS NOT NULL
        )
        SELECT k, token FROM peel
        """,
        recipes=recipes,
    )
    return (
        peeled.select(F.col("k").alias(key), token_id(F.col("token")).alias("topping_id"))
        .where(F.col("topping_id").isNotNull())
    )


def concat_lists(lines: DataFrame, col: str = "extras", by: str = "order_id") -> DataFrame:
    """Per group, its non-empty list texts joined by ',' in binary order, and the token count."""
    present = lines.where(F.col(col).isNotNull() & (F.col(col) != ""))
    return present.groupBy(by).agg(
        F.array_join(F.array_sort(F.collect_list(col)), ",").alias("all_tags"),
        F.sum(piece_count(col)).cast("bigint").alias("count_tags"),
    )


# DuckDB formulations, used by the SQL cross-checks.
EXPLODE_ID_LIST_SQL = f"""
WITH l AS (SELECT order_id, {PARSE_ID_LIST_SQL.format(col='extras')} AS ids FROM customer_orders)
SELECT order_id, CAST(p AS INTEGER) AS pos, CAST(ids[p] AS INTEGER) AS id
FROM l, range(1, len(ids) + 1) AS t(p)
"""

SPLIT_LIST_BY_ORDINAL_SQL = """
WITH l AS (SELECT order_id, string_split(exclusions, ',') AS pieces FROM customer_orders
           WHERE exclusions IS NOT NULL AND exclusions <> '')
SELECT order_id, CAST(n AS INTEGER) AS num, trim(pieces[n], ' ' || chr(9)) AS token
FROM l, range(1, len(pieces) + 1) AS t(n)
"""

SPLIT_LIST_RECURSIVE_SQL = f"""
SELECT pizza_id, CAST(id AS INTEGER) AS topping_id
FROM (SELECT pizza_id, unnest({PARSE_ID_LIST_SQL.format(col='toppings')}) AS id FROM pizza_recipes)
"""

CONCAT_LISTS_SQL = """
SELECT order_id, string_agg(extras, ',' ORDER BY extras) AS all_tags,
       CAST(sum(len(string_split(extras, ','))) AS BIGINT) AS count_tags
FROM customer_orders WHERE extras IS NOT NULL AND extras <> ''
GROUP BY order_id
"""
