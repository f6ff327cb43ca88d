"""Multi-step jobs that compose the operators: loads, publishing, refreshes and analyses."""
