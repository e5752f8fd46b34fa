"""loanlens: lending-model audits as Spark DataFrame operators.

Harmonizes yearly application registers, fits and calibrates scorecards and
a bagged challenger, explains their decisions, and measures drift and
adverse impact, all as composable DataFrame operators.
"""

__version__ = "0.1.0"
