"""Affiliation jobs: the affiliations listed in cleaned characters' Loyalty
text, how many characters list each, and which affiliations are linked
through characters that list several."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.functions import text
from quillstack.operators import graph
from quillstack.plans import presets as P
from quillstack.plans.roster import CLEAN_ENTITIES_SQL, clean_entities
from quillstack.sources import catalog


def affiliation_lists(cleaned: DataFrame) -> DataFrame:
    """Name and the distinct affiliations of each cleaned row."""
    return cleaned.select("Name", F.array_distinct(text.split_list("Loyalty", P.LOYALTY_SEPARATOR)).alias("affiliations"))


def loyalty_affiliation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per affiliation: distinct characters (Names) and rows listing it."""
    listed = affiliation_lists(clean_entities(spark, data_dir)).select(
        "Name", F.explode("affiliations").alias("affiliation")
    )
    return listed.groupBy("affiliation").agg(
        F.count_distinct("Name").alias("characters"), F.count(F.lit(1)).alias("rows")
    )


def affiliation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per affiliation: its component (smallest affiliation of the connected
    part, linking affiliations listed together on one row) and the size."""
    catalog.checkpoint_root(spark)
    lists = affiliation_lists(clean_entities(spark, data_dir)).select("affiliations")
    nodes = lists.select(F.explode("affiliations").alias("node"))
    comps = graph.connected_components(nodes, graph.star_edges(lists, "affiliations"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("affiliation"), "component", "size")


# ---------------------------------------------------------------- result SQL

_PIECES = (
    "list_distinct(list_filter(list_transform(string_split(Loyalty, '|'), lambda x: trim(x, ' ')), "
    "lambda x: x <> ''))"
)

AFFILIATION_COUNTS_SQL = f"""
WITH c AS ({CLEAN_ENTITIES_SQL}),
     a AS (SELECT Name, unnest({_PIECES}) AS affiliation FROM c)
SELECT affiliation, count(DISTINCT Name) AS characters, count(*) AS rows FROM a GROUP BY affiliation
"""

AFFILIATION_COMPONENTS_SQL = f"""
WITH RECURSIVE c AS ({CLEAN_ENTITIES_SQL}),
     l AS (SELECT {_PIECES} AS p FROM c),
     nodes AS (SELECT DISTINCT unnest(p) AS node FROM l),
     pairs AS (SELECT DISTINCT x AS a, y AS b FROM (SELECT unnest(p) AS x, p FROM l) s,
               (SELECT unnest(p) AS y, p AS q FROM l) t WHERE s.p = t.q),
     reach(a, b) AS (SELECT node, node FROM nodes
                     UNION SELECT r.a, e.b FROM reach r JOIN pairs e ON r.b = e.a),
     comp AS (SELECT a AS affiliation, min(b) AS component FROM reach GROUP BY a)
SELECT affiliation, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
