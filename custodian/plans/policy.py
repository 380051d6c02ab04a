"""Default parameters of the governance jobs (cutoffs are zone-less UTC)."""

# Responses last edited before this are past retention.
RETENTION_CUTOFF = "2023-01-01 00:00:00"
# Responses soft-deleted before this are removed for good.
CLEAN_UP_CUTOFF = "2026-09-01 00:00:00"
# Content and REST response deletion use this cutoff.
PURGE_CUTOFF = "2023-06-24 00:00:00"
# Admin-like actions after this count as recent.
ADMIN_ACTION_CUTOFF = "2024-01-01 00:00:00"
# Sign-ins after this make a user active for role reassignment.
ROLE_LOGIN_CUTOFF = "2024-05-23 00:00:00"
# Sign-ins after this make a contact active for the admin-status lists.
ACTIVE_LOGIN_CUTOFF = "2023-12-16 00:00:00"
# The clock of soft deletes and schedules.
NOW = "2026-12-15 00:00:00"
# Base address of the platform's admin pages.
EDIT_LINK_BASE = "https://surveys.example.test"
# Group built from the holders of one role.
GROUP_ROLE = "Contact Administrator"
GROUP_NAME = "AllContactAdmins"
