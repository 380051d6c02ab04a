"""custodian: Spark jobs for governing survey-platform data.

The package turns the routine administration of a survey platform into
DataFrame pipelines: response retention with cascading soft deletes,
content purges, directory-identity migration, admin-activity audits, role
reassignment and demotion, scans for leaked e-mail addresses, and invitation
request batches.  Every operator takes DataFrames and returns DataFrames, so
a change can be previewed before anything is written; the jobs in
``custodian.plans`` read the raw tables, compose the operators and write new
snapshots, never overwriting their inputs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
