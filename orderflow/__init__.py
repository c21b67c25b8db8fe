"""orderflow: marketplace order data as Spark DataFrame jobs.

Landed API responses (search pages, order details, seller profiles, billing
periods, report files, token grants, login keys) are validated, normalised
and merged into stored tables with plain DataFrame transformations.
"""

__all__ = ["AS_OF"]

from orderflow.session import AS_OF
