"""Credit feature pipelines and reports, composed from :mod:`riskfold.operators`.

Only this package knows the credit tables' column names.
"""
