"""Reports on user behaviour over the action table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import attribution
from clicktrail.operators import behaviour as ops
from clicktrail.operators.funnels import funnel_steps
from clicktrail.operators.orders import payment_delay as delay_of_payments
from clicktrail.operators.sequences import frequent_sequences
from clicktrail.operators.sessions import page_visits
from clicktrail.plans import inputs


def idle_sessions(spark: SparkSession, folder: str, pause_minutes: int = 30) -> DataFrame:
    """Sessions rebuilt from each user's pauses, with the recorded ids they span."""
    return ops.idle_sessions(inputs.actions(spark, folder), pause_minutes)


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly retention of users by the week they were first seen."""
    return ops.user_retention(inputs.actions(spark, folder))


def unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Products that users ordered and have not paid since."""
    return ops.unpaid_orders(inputs.actions(spark, folder))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that sessions pay for together, with their lift."""
    return ops.bought_together(inputs.actions(spark, folder))


def search_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Searches per keyword, and the payments that follow them."""
    return ops.search_payments(inputs.actions(spark, folder))


def session_path_parts(spark: SparkSession, folder: str, length: int = 100) -> DataFrame:
    """Session paths cut into numbered rows of limited length."""
    return ops.session_path_parts(page_visits(inputs.actions(spark, folder)), length)


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that go through each funnel's pages in order, step by step."""
    visits = page_visits(inputs.actions(spark, folder))
    return ops.session_funnel(visits, funnel_steps(inputs.funnels(spark, folder)))


def frequent_funnels(spark: SparkSession, folder: str, min_share: float = 0.1) -> DataFrame:
    """Page sequences that many sessions go through in order: the funnels worth measuring."""
    return frequent_sequences(page_visits(inputs.actions(spark, folder)), min_share)


def payment_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How long orders stay unpaid, with recent orders counted fairly."""
    return delay_of_payments(inputs.actions(spark, folder))


def page_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """What each page contributes to payments, judged by all paths through the shop."""
    return attribution.page_attribution(attribution.paid_paths(inputs.actions(spark, folder)))
