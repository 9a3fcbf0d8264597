"""Generate, sample, join and aggregate a skewed event log in which one hot key holds 90% of the rows."""
