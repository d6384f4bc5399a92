"""Reports over the layers: KPIs, audits, data checks, analytics and storage jobs."""
