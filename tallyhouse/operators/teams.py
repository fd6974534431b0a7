"""Team co-membership graph, with weighted degree and PageRank.

Small teams are expanded into pairwise edges. Large teams are not, since the number of pairs grows
quadratically with team size. Instead, each of their members gets a *membership* (``_seats``) in a
*group* (``_crowds``), the union of the large teams they belong to. A sum over a node's neighbours
is then the group's sum minus the node's own value. Members of the same large teams share one group,
so its sum is computed only once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
)

from tallyhouse.operators.cooccurrence import explode_block_pairs
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.sources.scratch import materialize

LARGEST_SMALL_TEAM = 64
LINKS_PER_TASK = 1_000_000
_CHECKPOINT_INTERVAL = 10


class TeamNetwork:
    """A graph connecting the members of each sorted ``team`` array in ``teams``.

    An edge's weight is the number of distinct ``scope`` values in which its two nodes share a team,
    or 1 if there are no ``scope`` columns. ``teams`` is scanned twice.
    """

    def __init__(self, teams: DataFrame, scope: Sequence[str] = ()) -> None:
        is_large = size("team") > LARGEST_SMALL_TEAM
        small_teams = teams.filter(~is_large)
        large_teams = teams.filter(is_large)
        pairs = explode_block_pairs(
            small_teams.select(*scope, "team"), "team", LARGEST_SMALL_TEAM
        ).distinct()
        edges = pairs.selectExpr(
            *scope, "stack(2, a, b, 1, b, a, 1) AS (node, target, weight)"
        )
        self._seats = self._crowds = None
        if not large_teams.isEmpty():
            self._seats, self._crowds = _build_memberships_and_groups(
                large_teams, scope
            )
            edges = _exclude_group_links(edges, self._seats, scope)
        weights = edges.groupBy("node", "target").agg(F.sum("weight").alias("weight"))
        self._links = materialize(weights)

    def strengths(self) -> DataFrame:
        """Return each non-isolated ``node`` with its weighted degree as ``value``."""
        weights = self._links.select("node", "weight")
        if self._crowds is not None:
            weights = weights.union(
                self._crowd_sums(self._crowds.select("crowd", "weight"))
            )
        return _totals(weights)

    def page_rank(
        self, nodes: DataFrame, steps: int, damping: float = 0.85
    ) -> DataFrame:
        """Add a ``score`` for each ``node`` after ``steps`` iterations of weighted PageRank.

        A dangling node distributes its score evenly over all nodes. All dangling nodes have the
        same score, so their contribution is computed on the driver without scanning the data.
        """
        strengths = materialize(self.strengths().toDF("node", "strength"))
        num_connected, max_strength = strengths.agg(
            count("*"), F.max("strength")
        ).first()
        is_skewed = num_connected > 0 and max_strength > LINKS_PER_TASK
        num_nodes = max(nodes.count(), 1)

        def normalize_weights(df: DataFrame) -> DataFrame:
            joined = join_null_safe(df, strengths, ["node"])
            return materialize(
                joined.withColumn("weight", col("weight") / col("strength"))
            )

        edges = normalize_weights(self._links)
        groups = None if self._crowds is None else normalize_weights(self._crowds)
        contribution = (col("weight") * col("score")).alias("value")
        base_score = 1 / num_nodes
        scores = strengths.select("node", lit(base_score).alias("score"))
        for iteration in range(1, steps + 1):
            base_score = (
                1 - damping + damping * (num_nodes - num_connected) * base_score
            ) / num_nodes
            contribs = _join_scores(edges, scores, is_skewed).select(
                "target", contribution
            )
            if groups is not None:
                group_contribs = join_null_safe(groups, scores, ["node"]).select(
                    "crowd", contribution
                )
                contribs = contribs.union(self._crowd_sums(group_contribs))
            score = (col("value") * damping + base_score).alias("score")
            scores = _totals(contribs).select("node", score)
            # With groups, each iteration reads the scores twice and would double the plan size.
            if groups is not None or iteration % _CHECKPOINT_INTERVAL == 0:
                scores = materialize(scores)
        return nodes.join(scores, "node", "left").fillna({"score": base_score})

    def _crowd_sums(self, values: DataFrame) -> DataFrame:
        """Sum ``(crowd, value)`` rows by group and return each membership's node with that sum."""
        return join_null_safe(self._seats, _totals(values, "crowd"), ["crowd"]).select(
            "node", "value"
        )


def _join_scores(edges: DataFrame, scores: DataFrame, is_skewed: bool) -> DataFrame:
    """Join node scores to edges.

    Unless a hot key must be split, scores keep their partitioning, saving a shuffle per iteration.
    """
    if is_skewed:
        return join_null_safe(edges, scores, ["node"])
    return edges.join(scores.hint("merge"), "node")


def _build_memberships_and_groups(
    large_teams: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return one membership per scope and large-team member, and the nodes of each group."""
    teams_with_id = large_teams.withColumn("id", sha2(to_json("team"), 256))
    members = materialize(
        teams_with_id.select(*scope, "id", explode("team").alias("node")).distinct()
    )
    memberships = members.groupBy(*scope, "node").agg(
        sort_array(collect_list("id")).alias("ids")
    )
    memberships = materialize(
        memberships.withColumn("crowd", sha2(to_json("ids"), 256))
    )
    group_teams = memberships.select("crowd", explode("ids").alias("id")).distinct()
    groups = (
        members.select("id", "node")
        .distinct()
        .join(group_teams, "id")
        .drop("id")
        .distinct()
    )
    return memberships, materialize(groups.withColumn("weight", lit(1)))


def _exclude_group_links(
    edges: DataFrame, memberships: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Drop the edges that a group already covers.

    Each membership also gets a self-loop of weight -1 to cancel its own share of the group's sum.
    """
    joined = edges
    for endpoint in ("node", "target"):
        endpoint_teams = memberships.selectExpr(
            *scope, f"node AS {endpoint}", f"ids AS {endpoint}_ids"
        )
        joined = join_null_safe(joined, endpoint_teams, [*scope, endpoint], "left")
    direct_edges = joined.filter(
        "arrays_overlap(node_ids, target_ids) IS NOT TRUE"
    ).select(edges.columns)
    return direct_edges.union(
        memberships.selectExpr(*scope, "node", "node AS target", "-1 AS weight")
    )


def _totals(values: DataFrame, key: str = "node") -> DataFrame:
    return values.toDF(key, "value").groupBy(key).agg(F.sum("value").alias("value"))
