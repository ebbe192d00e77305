"""Structured Streaming jobs: checkpointed progress and replay-safe sinks."""

#: File streams skip files modified long before the newest one they know, a week by default.
#: Late deliveries must not get lost, so no file is too old.
ANY_AGE = "36500d"
