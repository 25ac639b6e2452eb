"""The daily report: scorecards, rankings, sales detail, workbooks and the outbox."""
