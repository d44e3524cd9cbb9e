"""Customer reachability and account linking based on phone numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit

from tillbook.functions.phones import is_valid_phone
from tillbook.operators.bookings import distinct_customers
from tillbook.operators.components import connected_components
from tillbook.operators.joins import salted_join, split_join
from tillbook.session import store
from tillbook.sources.reader import Source


def reachable_customers(spark: SparkSession, source: str) -> DataFrame:
    """Count each merchant's customers with a valid phone number, only invalid ones, or none."""
    tables = Source(spark, source)
    phones = tables.table("user_phones")
    phone_status = phones.groupBy("user_id").agg(
        bool_or(is_valid_phone(col("phone"))).alias("valid")
    )
    has_valid_phone = col("valid")
    return (
        split_join(
            distinct_customers(tables.all_bookings()), phone_status, ["user_id"], "left"
        )
        .groupBy("business_id")
        .agg(
            count("*").alias("users"),
            count_if(has_valid_phone).alias("reachable"),
            count_if(~has_valid_phone).alias("invalid_only"),
            count_if(has_valid_phone.isNull()).alias("unlisted"),
        )
    )


def linked_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts into connected components linked by shared phone numbers.

    A large group indicates that distinct-user counts overstate the number of people. ``group_id``
    is the group's smallest user id. Only valid numbers link accounts.
    """
    phones = Source(spark, source).table("user_phones").dropna(subset=["user_id"])
    valid_phones = phones.filter(is_valid_phone(col("phone")))
    # Link each number's users to a single owner so the edge count stays linear, even for widely
    # shared placeholder numbers.
    owners = (
        valid_phones.groupBy("phone")
        .agg(F.min("user_id").alias("owner"), F.max("user_id").alias("last"))
        .filter(col("owner") != col("last"))
    )
    edges = salted_join(valid_phones, owners, ["phone"]).select("user_id", "owner")
    members = store(connected_components(edges).withColumnRenamed("node", "user_id"))
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), count("*").alias("group_size")
    )
    linked_users = salted_join(members, groups, ["component"])
    return split_join(
        phones.select("user_id").distinct(), linked_users, ["user_id"], "left"
    ).select(
        "user_id",
        coalesce("group_id", "user_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
