"""Reports and analyses over the event log, as DataFrame plans."""
