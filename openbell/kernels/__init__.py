"""The numpy arithmetic that runs inside tasks, on one bounded piece of data at a time."""
