"""User order activity, alert history and coordinated account detection."""
