"""DataFrame-to-DataFrame operators shared by the jobs in ``ludora.plans``."""
