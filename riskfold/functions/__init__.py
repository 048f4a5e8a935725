"""Column-level helpers that encode the library's missing-value rules.

* NaN is treated as missing: :func:`clean` turns it into SQL NULL.
* Division follows IEEE: a nonzero value over zero is a signed infinity and
  zero over zero is missing (:func:`ieee_div`), so an infinity carries into
  sums, means and maxima the way floating-point arithmetic does.
* A comparison against a missing value is false, so 0/1 flags are 0 (:func:`flag`).
"""

from riskfold.functions.arith import (
    INF,
    as_col,
    clamp_positive,
    clean,
    flag,
    ieee_div,
    null_if,
    safe_name,
)
