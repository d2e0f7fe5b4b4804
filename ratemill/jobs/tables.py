"""Table names for scoring and monitoring runs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class RunTables:
    """Table names within a warehouse. Snapshot tables are partitioned by `run_date`."""

    foundation: str = "data_foundation.loan"

    inputs: str = "model_monitoring.loan_data"
    features: str = "feature_lib_etl.fl_etl_loan"
    predictions: str = "feature_lib_ml.fl_ml_loan"
    actuals: str = "model_monitoring.loan_actual_int_rate"

    summary_history: str = "model_monitoring.loan_data_summary"
    performance_history: str = "model_monitoring.model_performance_loan"

    @classmethod
    def of_portfolio(cls, source_table: str) -> "RunTables":
        """Derive table names from `source_table` so multiple portfolios can share a run date."""
        name = source_table.rpartition(".")[2]
        return cls(
            foundation=source_table,
            inputs=f"model_monitoring.{name}_data",
            features=f"feature_lib_etl.fl_etl_{name}",
            predictions=f"feature_lib_ml.fl_ml_{name}",
            actuals=f"model_monitoring.{name}_actual_int_rate",
            summary_history=f"model_monitoring.{name}_data_summary",
            performance_history=f"model_monitoring.model_performance_{name}",
        )


DEFAULT_TABLES = RunTables()
