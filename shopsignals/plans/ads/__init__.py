"""Ad click analyses: counts by province, daily caps, fraud scoring and purchase attribution."""
