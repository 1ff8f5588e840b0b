"""Reproducible samples, train/test splits and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators.sampling import SPLIT, assign_folds, sample_rows
from txrisk.plans.training_data import write_split
from txrisk.schema import ACCOUNT_ID_COL, FRAUD_COL, LABEL_COL, TRANSACTION_ID_COL
from txrisk.session import new_work_folder
from txrisk.sources.tables import read_table

SAMPLE_SIZE = 1000


def sample_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of `SAMPLE_SIZE` transactions for quick experiments."""
    return sample_rows(
        read_table(spark, data_dir, "ledger"), SAMPLE_SIZE, key=[TRANSACTION_ID_COL]
    )


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's assignment in an exact 80/20 train/test split, writing both sets with all columns."""
    split_df = write_split(
        read_table(spark, data_dir, "ledger"), new_work_folder(spark, "random-split")
    )
    return split_df.select(TRANSACTION_ID_COL, ACCOUNT_ID_COL, SPLIT)


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split like `split_random`, stratifying by the fraud label to preserve the minority class proportion."""
    output_dir = new_work_folder(spark, "stratified-split")
    split_df = write_split(
        read_table(spark, data_dir, "ledger"), output_dir, stratify_by=FRAUD_COL
    )
    return split_df.select(TRANSACTION_ID_COL, FRAUD_COL, SPLIT)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled cases to five stratified folds."""
    cases_df = (
        read_table(spark, data_dir, "reviewed_requests")
        .select("review_id", LABEL_COL)
        .filter(f"{LABEL_COL} IN (0, 1)")
    )
    return assign_folds(cases_df, LABEL_COL, key=["review_id"])
