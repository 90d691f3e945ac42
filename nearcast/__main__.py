from nearcast.cli import main

main()
