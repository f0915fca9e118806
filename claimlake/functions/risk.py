"""Fixed fraud rules based on the `amount` and `status` columns."""

# Amount thresholds above which any claim, or a rejected claim, is suspect.
LARGE_AMOUNT = 5000
LARGE_REJECTED_AMOUNT = 1000

_LARGE = f"amount > {LARGE_AMOUNT}"
_REJECTED = "status <=> 'REJECTED'"

# The flag is not derived from the score: a small rejected claim scores low but is still flagged.
IS_HIGH_RISK = f"({_LARGE} OR {_REJECTED})"
FRAUD_FLAG = f"if({IS_HIGH_RISK}, 'HIGH_RISK', 'NORMAL')"
FRAUD_SCORE = (
    f"if({_LARGE}, 0.9, if({_REJECTED} AND amount > {LARGE_REJECTED_AMOUNT}, 0.8, 0.1))"
)
