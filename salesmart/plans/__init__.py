"""Multi-step jobs: publishing the warehouse, catalogue-driven checks, incremental fact maintenance and the nightly run."""
