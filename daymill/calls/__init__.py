"""Per-user call counts from daily regional files, with idempotent loads into a serving table."""
