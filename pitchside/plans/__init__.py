"""Multi-step jobs: building and checking the warehouse, daily refresh, reports."""
