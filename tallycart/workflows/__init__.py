"""Multi-step jobs that validate their inputs and publish their outputs atomically."""
