"""Session and page-flow reports over the action table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.config import checkpointed
from clicktrail.operators import funnels as fops
from clicktrail.operators import sessions as ops
from clicktrail.operators.series import chart_series
from clicktrail.plans import inputs


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    """Valid visits of the folder's action table."""
    return ops.page_visits(inputs.actions(spark, folder))


def page_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Valid actions as page visits (session, page, time, input position)."""
    return _visits(spark, folder)


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacent page pairs of every session in visit order."""
    return ops.page_transitions(_visits(spark, folder))


def transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each ordered page pair."""
    return ops.transition_counts(page_transitions(spark, folder))


def transition_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Each page pair's rounded percent of the departures from its source page."""
    return ops.transition_rates(transition_counts(spark, folder))


def session_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's pages as one ordered list, with size and time span."""
    return ops.session_paths(_visits(spark, folder))


def entry_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions starting on each page."""
    return ops.entry_page_counts(_visits(spark, folder))


def exit_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions ending on each page."""
    return ops.exit_page_counts(_visits(spark, folder))


def page_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, distinct sessions and departures per page."""
    return ops.page_visit_counts(_visits(spark, folder))


def session_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size, span and action-type counts of every session."""
    return ops.session_action_counts(inputs.actions(spark, folder))


def user_session_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Actions, sessions and time span per user."""
    return ops.user_session_counts(inputs.actions(spark, folder))


def funnel_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Every funnel's ordered steps of adjacent page pairs."""
    return fops.funnel_steps(inputs.funnels(spark, folder))


def funnel_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Transitions that equal a step of some funnel."""
    return fops.funnel_transitions(page_transitions(spark, folder),
                                   funnel_steps(spark, folder))


def first_page_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Transitions leaving each funnel's first page."""
    return fops.first_page_departures(transition_counts(spark, folder),
                                      funnel_steps(spark, folder))


def funnel_step_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every funnel step's page pair, 0 when absent."""
    return fops.funnel_step_counts(transition_counts(spark, folder),
                                   funnel_steps(spark, folder))


def funnel_step_base(spark: SparkSession, folder: str) -> DataFrame:
    """Every funnel step's count and denominator."""
    return fops.funnel_step_base(transition_counts(spark, folder),
                                 funnel_steps(spark, folder)).drop("src", "dst")


def page_conversion_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel conversion from the action table."""
    return fops.page_conversion(transition_counts(spark, folder), funnel_steps(spark, folder))


def page_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel conversion from the raw text log (accepted lines, seq = line_id).

    The parsed visits are checkpointed once, since pairing reads them several
    times and parsing text is the expensive part.
    """
    visits = checkpointed(ops.page_visits(inputs.log_actions(spark, folder)))
    counts = ops.transition_counts(ops.page_transitions(visits))
    return fops.page_conversion(counts, funnel_steps(spark, folder))


def funnel_edge_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per funnel and edge, the rate of its last step, from the text log."""
    return fops.funnel_edge_rates(page_conversion(spark, folder))


def funnel_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Per funnel: step edges against conversion percent, in step order."""
    conversion = page_conversion_from_table(spark, folder)
    return chart_series(conversion, label="edge", value="pct", order_by=("step",),
                        group_by=("funnel_id",))


def page_conversion_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion per log date; sessions pair only within a date."""
    actions = inputs.actions(spark, folder)
    visits = ops.page_visits(actions, extra=("date",))
    transitions = ops.page_transitions(visits, keys=("date", "session_id"))
    return fops.page_conversion_per_date(transitions, funnel_steps(spark, folder),
                                         actions.select("date"))


def approx_sessions_per_page(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sessions per page (HLL sketches)."""
    from clicktrail.operators.sketches import approx_sessions_per_page as estimate
    return estimate(_visits(spark, folder))


def approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of visits per session."""
    from clicktrail.operators.sketches import session_length_quantiles
    return session_length_quantiles(_visits(spark, folder))


def page_rank_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of pages over the observed transition counts."""
    from clicktrail.operators.graph import page_rank
    return page_rank(transition_counts(spark, folder))


def page_hops_from_entry(spark: SparkSession, folder: str, start: str = "1") -> DataFrame:
    """Shortest hop count from the start page to every reachable page."""
    from clicktrail.operators.graph import hops_from
    return hops_from(transition_counts(spark, folder), start)


def next_page_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out next-page predictions of a model trained on the action table."""
    from clicktrail.operators.models import next_page_model as train_and_score
    return train_and_score(inputs.actions(spark, folder))


def pay_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out payment probabilities of a model trained on early session actions."""
    from clicktrail.operators.models import pay_propensity_model as train_and_score
    return train_and_score(inputs.actions(spark, folder))


def conversion_from_text_log(spark: SparkSession, log_path: str,
                             funnels: DataFrame) -> DataFrame:
    """Funnel conversion straight from tab-separated log files.

    Lines are read with their input position (file, split, line), bad lines
    are rejected before pairing, and time ties follow the input position.
    """
    from clicktrail.sources.action_log import read_log_text, scan_action_log
    lines = read_log_text(spark, log_path)
    accepted = scan_action_log(lines.drop("line_id"), keep=("line_pos",))
    visits = ops.page_visits(accepted.withColumnRenamed("line_pos", "seq"))
    counts = ops.transition_counts(ops.page_transitions(checkpointed(visits)))
    return fops.page_conversion(counts, fops.funnel_steps(funnels))


def print_page_conversion(conversion: DataFrame, out=None) -> None:
    """Print the conversion rows, one per funnel step, in funnel and step order.

    The rows are bounded by the number of funnel steps, so they are brought
    to the driver for printing.
    """
    import sys
    stream = out or sys.stdout
    for r in conversion.orderBy("funnel_id", "step").toLocalIterator():
        pct = "NULL" if r["pct"] is None else f"{r['pct']:.2f}"
        print(f"{r['funnel_id']}\t{r['step']}\t{r['edge']}\t{r['n']}\t{r['base']}\t{pct}",
              file=stream)
