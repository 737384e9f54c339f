"""Behavioural segmentation of card holders on Spark.

The package turns a six-month card-holder extract into segments: it cleans and
deduplicates deliveries, scales the 17 behavioural features, reduces them to two
principal components, clusters the points with k-means and Gaussian mixtures,
chooses the number of segments, measures how stable the segments are on held-out
holders and reports which groups spend the most or leave a limit or balance unused.

Every step is a DataFrame operation. Only model parameters (a few dozen numbers)
ever reach the Spark driver; per-holder rows stay distributed.
"""

FEATURES = (
    "BALANCE",
    "BALANCE_FREQUENCY",
    "PURCHASES",
    "ONEOFF_PURCHASES",
    "INSTALLMENTS_PURCHASES",
    "CASH_ADVANCE",
    "PURCHASES_FREQUENCY",
    "ONEOFF_PURCHASES_FREQUENCY",
    "PURCHASES_INSTALLMENTS_FREQUENCY",
    "CASH_ADVANCE_FREQUENCY",
    "CASH_ADVANCE_TRX",
    "PURCHASES_TRX",
    "CREDIT_LIMIT",
    "PAYMENTS",
    "MINIMUM_PAYMENTS",
    "PRC_FULL_PAYMENT",
    "TENURE",
)
"""The 17 behavioural features, in the order every vector uses."""

KEY = "CUST_ID"
