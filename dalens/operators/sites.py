"""Applications that concern the same site, followed back to the first of them.

Applications are related when they share an address, or through any chain of applications
that do.  Every application is linked to the least number at each of its addresses, so an
address with very many applications gives one link each, not all pairs.  The larger an
extract, the more of its applications are linked; the links are contracted in rounds that
each leave a part of them, so all rounds together move only a few times the links.  Places
within a group come from one sort over all groups, so a group of any size is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dalens.functions.dates import parse_calendar_date
from dalens.functions.ordering import with_row_order
from dalens.functions.text import normal_form
from dalens.session import materialize


def site_links(raw: DataFrame) -> DataFrame:
    """``a, b``: each application number beside a smaller one at the same address.

    Addresses are compared without case and extra white space; null and blank ones link nothing.
    """
    listed = raw.where("PlanningPortalApplicationNumber is not null").select(F.col("PlanningPortalApplicationNumber").alias("a"), F.explode("Location.FullAddress").alias("address"))
    at = materialize(listed.select("a", normal_form(F.col("address")).alias("address")).where("address <> ''"), "site-links")
    first = at.groupBy("address").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").select("address", "b")
    return at.join(first, "address").where("a <> b").select("a", "b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, label`` of every node of ``links`` (columns ``a, b``); the label is the least node linked with it over any chain.

    In each round every node moves into the first node around it, itself included, in an
    order drawn anew; links between nodes that moved into one are done.  A round leaves at
    most about three quarters of the nodes, whatever the links look like.
    """
    links, rounds = materialize(links, "site-groups"), []
    while not rounds or not links.isEmpty():
        drawn = lambda c: F.struct(F.xxhash64(c, F.lit(len(rounds))).alias("turn"), F.col(c).alias("into"))
        both = links.select("a", "b").union(links.select("b", "a"))
        moved = materialize(both.groupBy("a").agg(F.min(drawn("b")).alias("near")).select(F.col("a").alias("node"), F.least(drawn("a"), "near")["into"].alias("into")), "site-groups")
        half = links.join(moved.toDF("a", "x"), "a").select("x", "b")
        whole = half.join(moved.toDF("b", "y"), "b").where("x <> y")
        links = materialize(whole.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(), "site-groups")
        rounds.append(moved)
    found = rounds.pop()
    while rounds:
        found = rounds.pop().join(found.toDF("into", "root"), "into", "left").select("node", F.coalesce("root", "into").alias("into"))
    found = materialize(found, "site-groups")
    return found.join(found.groupBy("into").agg(F.min("node").alias("label")), "into").select("node", "label")


def related_applications(raw: DataFrame) -> DataFrame:
    """``application_number, group_id, group_size, lodgement_date, sequence`` of every application.

    A group is named by its smallest number.  Its applications are in order of their earliest
    lodgement, those without one last, then of their number.  No address is returned.
    """
    labels = linked_groups(site_links(raw)).toDF("application_number", "group_id")
    number = F.col("PlanningPortalApplicationNumber").alias("application_number")
    applications = raw.where("PlanningPortalApplicationNumber is not null").groupBy(number).agg(F.min(parse_calendar_date(F.col("LodgementDate"))).alias("lodgement_date"))
    grouped = materialize(applications.join(labels, "application_number", "left"), "site-groups")
    one = F.lit(1).cast("bigint")
    alone = grouped.where("group_id is null").select("application_number", F.col("application_number").alias("group_id"), one.alias("group_size"), "lodgement_date", one.alias("sequence"))
    ordered = with_row_order(grouped.where("group_id is not null"), [F.col("group_id"), F.col("lodgement_date").asc_nulls_last(), F.col("application_number")], "place", "bigint")
    groups = ordered.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"), F.min("place").alias("first_place"))
    return alone.unionByName(ordered.join(groups, "group_id").select("application_number", "group_id", "group_size", "lodgement_date", (F.col("place") - F.col("first_place") + 1).alias("sequence")))
