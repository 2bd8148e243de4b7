"""Ingredients: recipes, requested extras and exclusions, labels and usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenstat.functions.lists import PARSE_ID_LIST_SQL, parse_id_list
from ovenstat.functions.predicates import not_cancelled
from ovenstat.operators.cleaning import CLEAN_LAYER_SQL
from ovenstat.plans.common import line_run_pairs

# Display names of the two house pizzas; other items show their menu name.
DISPLAY_NAMES = {1: "Meat Lovers", 2: "Veg Lovers"}


def recipe_items(pizza_recipes: DataFrame) -> DataFrame:
    """One row per list-parsed recipe item: ``pizza_id``, ``pos`` (from 1), ``topping_id``."""
    return pizza_recipes.select(
        "pizza_id", F.posexplode(parse_id_list("toppings")).alias("pos0", "topping_id")
    ).select("pizza_id", (F.col("pos0") + 1).alias("pos"), "topping_id")


def standard_ingredients(pizza_recipes: DataFrame, pizza_toppings: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Recipe items of named pizzas with pizza and topping names, ordered by pizza name."""
    items = recipe_items(pizza_recipes)
    named = items.join(pizza_toppings, "topping_id").join(pizza_names, "pizza_id")
    return named.orderBy(
        F.col("pizza_name").asc_nulls_first(), "pizza_id", "pos"
    ).select("pizza_name", "topping_name")


def topping_frequency(lines: DataFrame, pizza_toppings: DataFrame, ids: str) -> DataFrame:
    """How often each known topping appears in list column ``ids``, most frequent first.

    Ids are counted before the join, so only one row per distinct id leaves
    the partial aggregation.
    """
    counts = lines.select(F.explode(ids).alias("topping_id")).groupBy("topping_id").agg(
        F.count(F.lit(1)).alias("frequency")
    )
    return (
        counts.join(pizza_toppings, "topping_id")
        .select(F.col("topping_id").cast("bigint").alias("topping_id"), "topping_name", "frequency")
        .orderBy(F.col("frequency").desc(), F.col("topping_id").asc())
    )


def extras_frequency(lines: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    return topping_frequency(lines, pizza_toppings, "extra_ids")


def exclusions_frequency(lines: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    return topping_frequency(lines, pizza_toppings, "exclusion_ids")


def topping_name_map(pizza_toppings: DataFrame) -> Column:
    """A scalar subquery holding the id -> name map of the (small) topping table."""
    entries = F.collect_list(F.struct(F.col("topping_id").cast("int"), "topping_name"))
    return pizza_toppings.select(F.map_from_entries(entries)).scalar()


def _names(ids: str, lookup: str) -> Column:
    named = F.transform(ids, lambda i: F.try_element_at(F.col(lookup), i))
    return F.filter(named, lambda n: n.isNotNull())


def order_item_labels(lines: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """A label per menu line: display name, ' - Exclude ...', ' - Extra ...'."""
    display = F.col("pizza_name")
    for pid, label in sorted(DISPLAY_NAMES.items(), reverse=True):
        display = F.when(F.col("pizza_id") == pid, F.lit(label)).otherwise(display)
    named = lines.join(pizza_names, "pizza_id").withColumn("_names", topping_name_map(pizza_toppings))
    excl = _names("exclusion_ids", "_names")
    extra = _names("extra_ids", "_names")
    label = F.concat(
        display,
        F.when(F.size(excl) > 0, F.concat(F.lit(" - Exclude "), F.array_join(excl, ", "))).otherwise(F.lit("")),
        F.when(F.size(extra) > 0, F.concat(F.lit(" - Extra "), F.array_join(extra, ", "))).otherwise(F.lit("")),
    )
    return named.select("order_id", "pizza_id", "pizza_name", "exclusions", "extras", label.alias("order_item"))


def _occurrences(arr: str, t: Column) -> Column:
    return F.size(F.filter(arr, lambda x: x == t))


def topping_use(pairs: DataFrame, pizza_recipes: DataFrame, *keys: str) -> DataFrame:
    """Quantity of each topping id used by line-run ``pairs``, per value of ``keys``.

    A pizza uses its recipe less exclusions (not below 0) plus extras. Pairs
    are first counted per distinct (pizza, exclusions, extras) combination,
    which partial aggregation shrinks map-side; per-topping use is then
    computed once per combination and weighted by its count.
    """
    combos = pairs.groupBy(*keys, "pizza_id", "exclusion_ids", "extra_ids").agg(F.count(F.lit(1)).alias("n"))
    recipes = pizza_recipes.select("pizza_id", parse_id_list("toppings").alias("recipe_ids"))
    with_recipe = combos.join(recipes, "pizza_id", "left").withColumn(
        "recipe_ids", F.coalesce("recipe_ids", F.array().cast("array<int>"))
    )
    uses = with_recipe.select(
        *keys,
        "n",
        F.explode(
            F.transform(
                F.array_distinct(F.concat("recipe_ids", "extra_ids")),
                lambda t: F.struct(
                    t.alias("topping_id"),
                    (
                        F.greatest(F.lit(0), _occurrences("recipe_ids", t) - _occurrences("exclusion_ids", t))
                        + _occurrences("extra_ids", t)
                    ).alias("use"),
                ),
            )
        ).alias("u"),
    )
    return uses.groupBy(*keys, F.col("u.topping_id").alias("topping_id")).agg(
        F.sum(F.col("u.use") * F.col("n")).cast("bigint").alias("quantity")
    )


def ingredient_usage(
    lines: DataFrame, runs: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Toppings used by delivered pizzas: recipe less exclusions (not below 0) plus extras."""
    pairs = line_run_pairs(lines.select("order_id", "pizza_id", "exclusion_ids", "extra_ids"), runs, not_cancelled())
    return (
        topping_use(pairs, pizza_recipes)
        .where(F.col("quantity") > 0)
        .join(pizza_toppings, "topping_id")
        .select(F.col("topping_id").cast("bigint").alias("topping_id"), "topping_name", "quantity")
        .orderBy(F.col("quantity").desc(), "topping_id")
    )


# DuckDB cross-checks.
_RECIPES_SQL = f"SELECT pizza_id, {PARSE_ID_LIST_SQL.format(col='toppings')} AS ids FROM pizza_recipes"
STANDARD_INGREDIENTS_SQL = f"""
WITH items AS (SELECT pizza_id, unnest(ids) AS topping_id, generate_subscripts(ids, 1) AS pos FROM ({_RECIPES_SQL}))
SELECT n.pizza_name, t.topping_name
FROM items i JOIN pizza_toppings t USING (topping_id) JOIN pizza_names n USING (pizza_id)
ORDER BY n.pizza_name NULLS FIRST, i.pizza_id, i.pos"""
_FREQ_SQL = """{clean},
ids AS (SELECT unnest({col}) AS topping_id FROM lines)
SELECT t.topping_id, t.topping_name, count(*) AS frequency
FROM ids JOIN pizza_toppings t USING (topping_id)
GROUP BY t.topping_id, t.topping_name ORDER BY frequency DESC, t.topping_id"""
EXTRAS_FREQUENCY_SQL = _FREQ_SQL.format(clean=CLEAN_LAYER_SQL, col="extra_ids")
EXCLUSIONS_FREQUENCY_SQL = _FREQ_SQL.format(clean=CLEAN_LAYER_SQL, col="exclusion_ids")
ORDER_ITEM_LABELS_SQL = f"""{CLEAN_LAYER_SQL},
tm AS (SELECT map_from_entries(list(struct_pack(k := topping_id, v := topping_name))) AS m FROM pizza_toppings),
nm AS (SELECT l.*, n.pizza_name,
         CASE WHEN l.pizza_id = 1 THEN 'Meat Lovers' WHEN l.pizza_id = 2 THEN 'Veg Lovers' ELSE n.pizza_name END AS display,
         list_filter(list_transform(l.exclusion_ids, lambda i: tm.m[i]), lambda x: x IS NOT NULL) AS en,
         list_filter(list_transform(l.extra_ids, lambda i: tm.m[i]), lambda x: x IS NOT NULL) AS xn
       FROM lines l JOIN pizza_names n USING (pizza_id), tm)
SELECT order_id, pizza_id, pizza_name, exclusions, extras,
       display || CASE WHEN len(en) > 0 THEN ' - Exclude ' || array_to_string(en, ', ') ELSE '' END
               || CASE WHEN len(xn) > 0 THEN ' - Extra ' || array_to_string(xn, ', ') ELSE '' END AS order_item
FROM nm"""
INGREDIENT_USAGE_SQL = f"""{CLEAN_LAYER_SQL},
rec AS ({_RECIPES_SQL}),
p AS (SELECT l.pizza_id, l.exclusion_ids, l.extra_ids, coalesce(rc.ids, []) AS rids
      FROM lines l JOIN runs r USING (order_id) LEFT JOIN rec rc USING (pizza_id) WHERE r.cancellation = ''),
u AS (SELECT t.topping_id,
             greatest(0, len(list_filter(rids, lambda x: x = t.topping_id)) - len(list_filter(exclusion_ids, lambda x: x = t.topping_id)))
             + len(list_filter(extra_ids, lambda x: x = t.topping_id)) AS use
      FROM p JOIN pizza_toppings t ON list_contains(rids, t.topping_id) OR list_contains(extra_ids, t.topping_id))
SELECT t.topping_id, t.topping_name, CAST(sum(use) AS BIGINT) AS quantity
FROM u JOIN pizza_toppings t USING (topping_id)
GROUP BY t.topping_id, t.topping_name HAVING sum(use) > 0 ORDER BY quantity DESC, t.topping_id"""
