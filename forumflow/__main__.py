from forumflow.cli import main

main()
