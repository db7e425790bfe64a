"""Multi-step jobs that read inputs, run operators and publish their outputs."""
