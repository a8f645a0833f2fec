"""Writers that are safe to replay: every write names its run and micro-batch."""
