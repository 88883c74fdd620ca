"""Long-running jobs: watermarked windows, checkpoints and idempotent sinks."""
