"""Rebalance workloads by reassigning clients from overloaded analysts to teammates with capacity.

An analyst can belong to several teams, but their spare capacity must be allocated only once. The
algorithm therefore runs in passes, assigning each analyst to one team per pass. Overloaded analysts
offer just enough clients to get within the limit. Running totals map each team's offers, and its
members' spare capacity, to consecutive intervals. An offer whose interval is fully contained in one
member's interval moves to that member; the rest are deferred to a later pass.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.hours import null_to_zero, to_hundredths, total
from hourbook.operators.joins import join_lookup
from hourbook.operators.listing import stack
from hourbook.operators.ordering import running_total_within
from hourbook.reports.people import analyst_client_hours
from hourbook.reports.staffing import CAPACITY
from hourbook.session import configured
from hourbook.settings import DEFAULTS, Settings
from hourbook.sources.scratch import Workspace, checkpoint
from hourbook.sources.tables import Source, Tables

MOVE_SCHEMA = (
    "doc_id bigint, client string, from_analyst string, to_analyst string, work bigint"
)

# Broadcast joins collect to the driver first, and every pass would rebroadcast all the analysts.
_NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
}


def reassign_clients(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    capacity: float = CAPACITY,
) -> DataFrame:
    """Propose handovers, each moving all of an analyst's hours for one client to a teammate.

    No recipient ends up above `capacity` hours per month, and analysts stop handing over clients
    once they are within it. All figures are monthly averages. If `from_load_after` still exceeds
    `capacity`, no teammate has enough spare capacity for any of that analyst's remaining clients.
    """
    tables = Tables.open(spark, source)
    members = tables.team_codes.join(tables.analyst_map, "staff_code")
    accounts = analyst_client_hours(tables, settings).withColumn(
        "work", to_hundredths()
    )
    accounts = checkpoint(accounts)
    units_per_hour = 100 * settings.months
    moves = plan_handovers(accounts, members, limit=round(capacity * units_per_hour))

    load_parts = stack(
        "part",
        {
            "own": accounts.select("analyst_id", "work"),
            "moved": _net_load_changes(moves),
        },
    )
    load_before = total("work", where=F.col("part") == "own")
    load_after = total("work")
    loads = checkpoint(
        load_parts.groupBy("analyst_id").agg(
            load_before / units_per_hour, load_after / units_per_hour
        )
    )
    load_cols = {
        side: [f"{side}_load_before", f"{side}_load_after"] for side in ("from", "to")
    }
    for side in load_cols:
        moves = moves.join(
            loads.toDF(f"{side}_analyst", *load_cols[side]), f"{side}_analyst"
        )
    hours = (F.col("work") / units_per_hour).alias("hours")
    key_cols = ("doc_id", "client", "from_analyst", "to_analyst")
    return moves.select(*key_cols, hours, *load_cols["from"], *load_cols["to"])


def plan_handovers(accounts: DataFrame, members: DataFrame, limit: int) -> DataFrame:
    """Plan moves until no team can reduce an overload; return `MOVE_SCHEMA` rows with their `pass`.

    Every pass makes at least one move and no account moves twice, so the loop always terminates.

    Args:
        accounts: Positive integer `work` per `analyst_id` and `client`.
        members: Team memberships, as `doc_id` and `analyst_id` pairs.
        limit: The maximum work that one analyst should have.
    """
    spark = accounts.sparkSession
    join_keys = ["analyst_id", "client"]
    moves_by_pass = [spark.createDataFrame([], f"{MOVE_SCHEMA}, pass int").limit(0)]
    with configured(spark, _NO_BROADCAST_CONF), Workspace(spark) as workspace:
        loads = accounts.groupBy("analyst_id").agg(F.sum("work").alias("work"))
        members = members.select(
            "doc_id", "analyst_id", F.lit(limit).alias("room")
        ).distinct()
        members = workspace.table(_update_spare_capacity(members, loads))
        movable = workspace.table(
            accounts.join(members.where("room < 0"), "analyst_id", "left_semi")
        )
        for pass_number in count(1):
            moves = reduce(DataFrame.union, moves_by_pass)
            pending = movable.join(
                moves.select("from_analyst", "client").toDF(*join_keys),
                join_keys,
                "anti",
            )
            assignments = workspace.table(
                _assign_analysts_to_teams(members, pending, pass_number)
            )
            if assignments.isEmpty():
                return workspace.result(moves)
            new_moves = _place(
                _select_handover_candidates(pending, assignments),
                assignments.where("room > 0"),
                limit,
            )
            moves_by_pass.append(
                workspace.table(new_moves.withColumn("pass", F.lit(pass_number)))
            )
            members, stale_members = (
                workspace.table(
                    _update_spare_capacity(
                        members, _net_load_changes(moves_by_pass[-1])
                    )
                ),
                members,
            )
            workspace.free(stale_members, assignments)


def _net_load_changes(moves: DataFrame) -> DataFrame:
    """Return each analyst's net change in `work` from the moves."""
    outgoing = moves.select(
        F.col("from_analyst").alias("analyst_id"), (-F.col("work")).alias("work")
    )
    deltas = outgoing.union(moves.select("to_analyst", "work"))
    return deltas.groupBy("analyst_id").agg(F.sum("work").alias("work"))


def _update_spare_capacity(members: DataFrame, load_changes: DataFrame) -> DataFrame:
    spare_capacity = (F.col("room") - null_to_zero("work")).alias("room")
    return join_lookup(members, load_changes, "analyst_id", "left").select(
        "doc_id", "analyst_id", spare_capacity
    )


def _assign_analysts_to_teams(
    members: DataFrame, pending: DataFrame, seed: int
) -> DataFrame:
    """Assign each analyst to one of their teams that still has a feasible move.

    Teams are chosen by lowest seeded hash, so at least one team keeps all its members.
    """
    min_work = pending.groupBy("analyst_id").agg(F.min("work").alias("smallest"))
    can_move = F.min(F.when(F.col("room") < 0, F.col("smallest"))) <= F.max("room")
    teams = join_lookup(members, min_work, "analyst_id", "left").groupBy("doc_id")
    teams = teams.agg(can_move.alias("can_move")).where("can_move")
    selected_team = F.min_by("doc_id", F.xxhash64("doc_id", F.lit(seed))).alias(
        "doc_id"
    )
    return (
        join_lookup(members, teams, "doc_id")
        .groupBy("analyst_id", "room")
        .agg(selected_team)
    )


def _select_handover_candidates(
    pending: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Select each overloaded analyst's offers from the accounts that fit a teammate's capacity.

    Prefer the smallest account that clears the overload on its own; otherwise take the largest
    accounts until the overload is covered.
    """
    max_spare_capacity = assignments.groupBy("doc_id").agg(F.max("room").alias("most"))
    overloaded = join_lookup(
        assignments.where("room < 0"), max_spare_capacity, "doc_id"
    )
    eligible = pending.join(overloaded, "analyst_id").where("work <= most")
    sufficient_work = F.when(F.col("work") >= -F.col("room"), F.col("work"))
    order_by = [sufficient_work.asc_nulls_last(), F.desc("work"), "client"]
    cumulative = running_total_within(
        eligible, ["analyst_id"], order_by, "work", "offered"
    )
    return cumulative.where("offered - work < -room").select(
        "doc_id", "analyst_id", "client", "work"
    )


def _place(offers: DataFrame, recipients: DataFrame, limit: int) -> DataFrame:
    """Match offers to recipients with a binned range join on their running-total intervals.

    Spare capacity never exceeds `limit`, so `limit` is used as the bin size.
    """
    combined = stack(
        "side", {"offer": offers, "room": recipients.withColumnRenamed("room", "work")}
    )
    order_by = [F.desc("work"), "analyst_id", "client"]
    intervals = running_total_within(
        combined, ["doc_id", "side"], order_by, "work", "end"
    )
    first_bin, last_bin = (
        F.expr(f"({bound}) DIV {limit:d}") for bound in ("end - work", "end - 1")
    )
    capacity_bins = intervals.where("side = 'room'").select(
        "doc_id",
        F.explode(F.sequence(first_bin, last_bin)).alias("cell"),
        F.struct("analyst_id", "work", "end").alias("room"),
    )
    return (
        intervals.where("side = 'offer'")
        .withColumn("cell", first_bin)
        .join(capacity_bins, ["doc_id", "cell"])
        .where("end - work >= room.end - room.work AND end <= room.end")
        .select("doc_id", "client", "analyst_id", "room.analyst_id", "work")
        .toDF("doc_id", "client", "from_analyst", "to_analyst", "work")
    )
