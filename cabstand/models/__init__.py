"""Models trained on trip data.

Fitting takes a few aggregation passes and never shuffles the raw trips. A fitted model is a small
set of parameters applied as a column expression, so scoring runs in the same stage as the scan.
"""
