"""Predict checkout duration and sign-up probability from staff, store, hour and channel.

Both models multiply a base value by one learned factor per feature. Factors are fitted
sequentially on the residuals of the earlier ones, and shrink toward 1 for small samples. They are
stored as lookup tables and joined to the input, so the models scale to any number of staff. An
unseen feature value gets a factor of 1.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, hour, least, lit, log, xxhash64

from tillscore.functions.clock import to_calendar_date
from tillscore.operators.filters import (
    apply_channel_rules,
    filter_valid_timing,
    filter_signup_lines,
    filter_not_null,
)
from tillscore.operators.former_staff import former_staff_spellings
from tillscore.operators.joins import skew_safe_join
from tillscore.settings import DEFAULTS, ReportSettings
from tillscore.storage.workspace import materialise

FEATURES = ("channel", "hour", "store_id", "staff")

# Prior strengths: the checkouts, or expected sign-ups, at which a factor is shrunk by half.
PRIOR_CHECKOUTS = 8.0
PRIOR_SIGNUPS = 2.0

_CHECKOUT_ID_COLUMNS = ("store_id", "receipt_id", "staff", "completed_at")


@dataclass(frozen=True)
class FactorModel:
    """A base value and one `effect` lookup table per feature, all on the log scale."""

    base: float
    effects: dict[str, DataFrame]

    def with_prediction(self, df: DataFrame) -> DataFrame:
        """Add `log_prediction` to a DataFrame that contains the feature columns."""
        df = df.withColumn("log_prediction", lit(self.base))
        for feature, effects_df in self.effects.items():
            adjusted = col("log_prediction") + coalesce("effect", lit(0.0))
            df = skew_safe_join(df, effects_df, [feature]).withColumn(
                "log_prediction", adjusted
            )
            df = df.drop("effect")
        return df


def fit_factors(
    train_df: DataFrame, base: float, effect_agg: Callable[[Column], Column]
) -> FactorModel:
    """Fit the effects of each feature in sequence.

    `effect_agg` takes the current log prediction and returns the aggregate expression that
    estimates the effect of one feature value.
    """
    model = FactorModel(base, {})
    for feature in FEATURES:
        effects_df = (
            model.with_prediction(train_df)
            .groupBy(feature)
            .agg(effect_agg(col("log_prediction")).alias("effect"))
        )
        model = FactorModel(
            base, {**model.effects, feature: materialise(effects_df, "effects")}
        )
    return model


def predict_durations(
    checkouts: DataFrame,
    former_staff: DataFrame | None,
    learn_before: date,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Train on checkouts before `learn_before` and predict `expected_seconds` for the rest.

    Durations are fitted on the log scale, so the prediction is a typical duration rather than an
    arithmetic mean inflated by the long tail.
    """
    features_df = _with_features(
        filter_valid_timing(apply_channel_rules(checkouts, settings))
    )
    train_df, test_df = _split_train_test(
        features_df, former_staff, log("seconds"), learn_before
    )
    txns, total = col("txns"), col("total")
    mean_log_seconds = train_df.agg(F.sum(total) / F.sum(txns)).first()[0]
    model = fit_factors(
        train_df,
        (
            math.log(settings.target_seconds)
            if mean_log_seconds is None
            else mean_log_seconds
        ),
        lambda log_pred: F.sum(total - txns * log_pred)
        / (F.sum(txns) + PRIOR_CHECKOUTS),
    )
    return model.with_prediction(test_df).select(
        *_CHECKOUT_ID_COLUMNS,
        "seconds",
        exp("log_prediction").alias("expected_seconds"),
    )


def predict_signups(
    checkouts: DataFrame,
    fee_lines: DataFrame,
    former_staff: DataFrame | None,
    learn_before: date,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Train on checkouts before `learn_before` and predict sign-up `probability` for the rest."""
    join_keys = ["store_id", "receipt_id"]
    signups_df = materialise(
        filter_signup_lines(fee_lines).select(*join_keys).distinct(), "signups"
    )
    with_receipt_df = apply_channel_rules(checkouts, settings).dropna(
        subset="receipt_id"
    )
    labelled_df = skew_safe_join(
        _with_features(filter_not_null(with_receipt_df, "completed_at")),
        signups_df.withColumn("signed_up", lit(True)),
        join_keys,
    ).fillna({"signed_up": False})

    train_df, test_df = _split_train_test(
        labelled_df, former_staff, col("signed_up").cast("int"), learn_before
    )
    txns, total = col("txns"), col("total")
    txn_count, signup_count = (
        count or 0 for count in train_df.agg(F.sum(txns), F.sum(total)).first()
    )
    model = fit_factors(
        train_df,
        math.log((signup_count + 0.5) / (txn_count + 1)),
        lambda log_pred: log(
            (F.sum(total) + PRIOR_SIGNUPS)
            / (F.sum(txns * exp(log_pred)) + PRIOR_SIGNUPS)
        ),
    )
    probability = least(exp("log_prediction"), lit(1.0))
    return model.with_prediction(test_df).select(
        *_CHECKOUT_ID_COLUMNS, "signed_up", probability.alias("probability")
    )


def _with_features(checkouts: DataFrame) -> DataFrame:
    channel = xxhash64("order_type", lit("/"), "order_source")
    return checkouts.withColumns({"channel": channel, "hour": hour("completed_at")})


def _split_train_test(
    df: DataFrame, former_staff: DataFrame | None, label: Column, learn_before: date
) -> tuple[DataFrame, DataFrame]:
    """Return aggregated training totals and row-level test data, excluding former staff.

    The aggregate contains every staff spelling, so finding former staff needs no extra scan.
    """
    is_test = to_calendar_date(col("completed_at")) >= learn_before
    totals_df = df.groupBy(*FEATURES, is_test.alias("is_later")).agg(
        F.count("*").alias("txns"), F.sum(label).alias("total")
    )
    totals_df = materialise(totals_df, "cells")
    former_names_df = former_staff_spellings(totals_df, former_staff)
    train_df = totals_df.filter("NOT is_later")
    test_df = df.filter(is_test)
    return tuple(
        skew_safe_join(split_df, former_names_df, ["staff"], "left_anti")
        for split_df in (train_df, test_df)
    )
