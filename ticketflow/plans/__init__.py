"""Multi-step jobs and ready-made jobs over a folder of booking tables."""
