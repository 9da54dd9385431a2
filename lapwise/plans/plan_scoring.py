"""Score the strategists' hand-written race plans, and recommend plans based on earlier seasons."""

from pyspark.sql import DataFrame

from lapwise.dataset import TimingData
from lapwise.functions.lines import DEFAULT_PIT_LOSS_S
from lapwise.keys import PLAN_KEY
from lapwise.models import race_plans
from lapwise.operators.scoring import predict_laps
from lapwise.sources.parquet import write_table
from lapwise.sources.workspace import materialize


def score_plans(data: TimingData, output: str) -> DataFrame:
    """Write each plan's lap times and cumulative race time to the ``predicted_laps`` table and return it."""
    return write_table(
        predict_laps(data["stint_plans"], PLAN_KEY), output, "predicted_laps"
    )


def recommend_plans(
    data: TimingData, output: str, pit_loss_s: float = DEFAULT_PIT_LOSS_S
) -> DataFrame:
    """Write each race's ``tyre_models`` and ``recommended_stints``, and return the plans with their cost."""
    models = write_table(
        race_plans.tyre_models(data.indexed_laps, data["races"]), output, "tyre_models"
    )
    plans = materialize(race_plans.find_fastest_plans(models, pit_loss_s))
    write_table(race_plans.explode_plan_stints(plans), output, "recommended_stints")
    return plans
