"""Composed plans: the referral report and the analyses built on it."""
