"""Multi-step plans: batch replay of the alert loop and the store-writing jobs."""
