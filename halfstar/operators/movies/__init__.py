"""Movie catalog maintenance and the onboarding rating sheet for new users."""
