"""Credit-behaviour features on Spark.

Monthly loan snapshots become customer-level features for credit-risk
models: exposure, loan age and term, days past due, credit grade,
repayment, limit utilisation and loan-to-value, for each month and over
trailing 3, 6, 9 and 12-month windows.
"""

from arrears.session import local_session

__all__ = ["local_session"]
