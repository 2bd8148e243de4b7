"""For the kitchen: what goes on each pizza, and which pizzas are ordered together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenstat.functions.lists import PARSE_ID_LIST_SQL, parse_id_list
from ovenstat.operators.cleaning import CLEAN_LAYER_SQL
from ovenstat.plans.ingredients import topping_name_map


def _count(ids: str | Column, topping: Column) -> Column:
    return F.size(ids) - F.size(F.array_remove(ids, topping))


def _ticket(recipe: str, exclusions: Column, extras: Column, names: str) -> Column:
    """The named toppings of recipe less exclusions plus extras, sorted, with multiples marked."""
    toppings = F.transform(
        F.array_distinct(F.concat(recipe, extras)),
        lambda t: F.struct(
            F.try_element_at(F.col(names), t).alias("name"),
            t.alias("id"),
            (F.greatest(F.lit(0), _count(recipe, t) - _count(exclusions, t)) + _count(extras, t)).alias("amount"),
        ),
    )
    # Strings compare by code point, so the structs sort by name and then by id.
    used = F.array_sort(F.filter(toppings, lambda t: t["name"].isNotNull() & (t["amount"] > 0)))
    label = F.transform(
        used,
        lambda t: F.when(t["amount"] > 1, F.concat(t["amount"].cast("string"), F.lit("x"), t["name"])).otherwise(t["name"]),
    )
    return F.array_join(label, ", ")


def kitchen_tickets(lines: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """One row per line with its ``ingredients``: '2xBasil, Feta' and so on, '' when none are left.

    Each line meets at most one recipe row, and the lists are added and
    subtracted inside the row. A pizza without changes takes the text worked
    out once for its recipe.
    """
    none = F.array().cast("array<int>")
    names = topping_name_map(pizza_toppings)
    recipes = (
        pizza_recipes.select("pizza_id", parse_id_list("toppings").alias("recipe_ids"))
        .withColumn("_names", names)
        .withColumn("standard", _ticket("recipe_ids", none, none, "_names"))
        .drop("_names")
    )
    joined = lines.join(recipes, "pizza_id", "left").withColumns(
        {"recipe_ids": F.coalesce("recipe_ids", none), "_names": names}
    )
    unchanged = (F.size("exclusion_ids") == 0) & (F.size("extra_ids") == 0)
    ticket = F.when(unchanged, F.coalesce("standard", F.lit(""))).otherwise(
        _ticket("recipe_ids", F.col("exclusion_ids"), F.col("extra_ids"), "_names")
    )
    return joined.select("order_id", "pizza_id", "order_time", ticket.alias("ingredients"))


def menu_affinity(lines: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """How often two menu items share an order, and how that compares with chance.

    Orders are reduced to their set of distinct items and equal sets are
    counted once with a weight, so pairs are made per set and not per order,
    and a party order costs no more than its distinct items.
    """
    on_menu = lines.select("order_id", "pizza_id").join(pizza_names.select("pizza_id"), "pizza_id", "left_semi")
    baskets = (
        on_menu.groupBy("order_id")
        .agg(F.array_sort(F.collect_set("pizza_id")).alias("items"))
        .groupBy("items")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    rest = baskets.select("items", "orders", F.posexplode("items").alias("pos", "pizza_a"))
    # Pair each item with itself as well: that row counts the item's own orders.
    pairs = rest.select(
        "pizza_a", F.explode(F.slice("items", F.col("pos") + 1, F.size("items"))).alias("pizza_b"), "orders"
    )
    together = pairs.groupBy("pizza_a", "pizza_b").agg(F.sum("orders").alias("orders_together"))
    own = together.where("pizza_a = pizza_b")
    total = baskets.agg(F.sum("orders")).scalar()
    return (
        together.where("pizza_a < pizza_b")
        .join(own.select("pizza_a", F.col("orders_together").alias("orders_a")), "pizza_a")
        .join(own.select("pizza_b", F.col("orders_together").alias("orders_b")), "pizza_b")
        .select(
            "pizza_a",
            "pizza_b",
            "orders_together",
            (F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


# DuckDB cross-checks.
KITCHEN_TICKETS_SQL = f"""{CLEAN_LAYER_SQL},
l AS (SELECT row_number() OVER () AS line, * FROM lines),
rec AS (SELECT pizza_id, {PARSE_ID_LIST_SQL.format(col='toppings')} AS ids FROM pizza_recipes),
changes AS (
  SELECT line, unnest(ids) AS topping_id, 1 AS std, 0 AS excl, 0 AS extra FROM l JOIN rec USING (pizza_id)
  UNION ALL SELECT line, unnest(exclusion_ids), 0, 1, 0 FROM l
  UNION ALL SELECT line, unnest(extra_ids), 0, 0, 1 FROM l),
amounts AS (SELECT line, topping_id, greatest(0, sum(std) - sum(excl)) + sum(extra) AS amount FROM changes GROUP BY ALL),
tickets AS (
  SELECT line, string_agg(CASE WHEN amount > 1 THEN CAST(amount AS VARCHAR) || 'x' ELSE '' END || topping_name, ', '
                          ORDER BY topping_name, topping_id) AS ingredients
  FROM amounts JOIN pizza_toppings USING (topping_id) WHERE amount > 0 AND topping_name IS NOT NULL GROUP BY line)
SELECT order_id, pizza_id, order_time, coalesce(ingredients, '') AS ingredients FROM l LEFT JOIN tickets USING (line)"""
MENU_AFFINITY_SQL = """
WITH o AS (SELECT DISTINCT order_id, pizza_id FROM customer_orders WHERE pizza_id IN (SELECT pizza_id FROM pizza_names)),
n AS (SELECT pizza_id, count(*) AS orders FROM o GROUP BY pizza_id),
p AS (SELECT a.pizza_id AS pizza_a, b.pizza_id AS pizza_b, count(*) AS orders_together
      FROM o a JOIN o b ON a.order_id = b.order_id AND a.pizza_id < b.pizza_id GROUP BY 1, 2)
SELECT pizza_a, pizza_b, orders_together,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM o) / (CAST(na.orders AS DOUBLE) * nb.orders) AS lift
FROM p JOIN n na ON na.pizza_id = pizza_a JOIN n nb ON nb.pizza_id = pizza_b"""
