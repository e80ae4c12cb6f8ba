from scorelake.cli import main

main()
