"""The analyses, one function per question, over the clean layer."""
