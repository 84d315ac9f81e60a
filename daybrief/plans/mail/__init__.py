"""Jobs that process email replies in the reports' inboxes."""
