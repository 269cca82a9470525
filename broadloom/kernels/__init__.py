"""The NumPy steps that run inside tasks, on one bounded batch or one block's summary at a time."""
