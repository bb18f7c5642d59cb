"""Point-in-time campaign engagement analytics on Spark.

Daily vendor feeds of campaign definitions and message events are cleaned,
rolled up per user and campaign, merged into a running user state, and scored
against the campaign as it stood on each user's last active date. Every
operator is a DataFrame -> DataFrame function built from Spark's own
expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
