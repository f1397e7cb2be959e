"""Gold layer: presentation dimensions, marts, reports and the BI export."""
