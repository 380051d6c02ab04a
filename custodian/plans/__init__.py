"""End-to-end jobs.  Each reads the governance tables of a folder, composes the
operators and returns a DataFrame; jobs that change data also write new
snapshots, outboxes or id lists under a fresh run folder, never over their
inputs.  The default parameters are those of ``custodian.plans.policy``."""
