"""DataFrame-in / DataFrame-out operators of the credit-risk workflow."""
