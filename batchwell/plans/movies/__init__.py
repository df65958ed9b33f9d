"""Movies and their ratings: table copies, hourly rating snapshots, audits and reports."""
