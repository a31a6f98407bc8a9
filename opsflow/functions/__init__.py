"""Column expressions: ranks, tiers, alert identities, host keys, times, envelopes and address checks."""
